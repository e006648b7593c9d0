"""Column expressions that generate candidate PII spans and extract their format and context features.

The patterns favor recall, and their matches may overlap. Quantifiers are possessive or bounded so that long
runs of letters or digits cannot cause quadratic backtracking or overflow the regex engine's stack.
"""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    flatten,
    forall,
    instr,
    least,
    left,
    lit,
    lower,
    regexp_count,
    regexp_replace,
    replace,
    reverse,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
)

from searoom.llm.boosting import MAX_FEATURE
from searoom.llm.expressions import slice_code_points, let, prefix_scan

# Context keywords that typically precede each kind of PII.
CONTEXT_PATTERNS = {
    "email": "mail|contact|write|reach",
    "ip": r"\bip|host|server|client|login|connect",
    "card": "card|visa|amex|credit|debit|karte|carte|tarjeta",
    "phone": r"phone|\bt[eé]l|call|mobile|fax|\bcell|\bdial|m[oó]vil",
    "national_id": r"\bssn|social security|taxpayer|national id",
    "iban": "iban|account|konto|compte|cuenta|transfer",
    "birth_date": r"\bborn\b|birth|\bdob\b|geboren|naissance|nacimiento",
    "secret": r"passw|\bpwd|secret|token|key\b",
}
PII_KINDS = tuple(CONTEXT_PATTERNS)
# Kinds that have a rule: a pattern whose matches are always PII if they pass validation.
RULE_BASED_KINDS = PII_KINDS[:4]
# Preceding keywords and trailing units that suggest a number is not PII.
_NON_PII_CONTEXT_PATTERN = "order|invoice|tracking|serial|isbn|version|build|commit|checksum|sku|ref|total|timestamp"
_UNITS_PATTERN = r"^ ?(%|€|(usd|eur|kg|km|ms|bytes|units|people)\b)"

_CONTEXT_CHARS = 32
# No PII value is shorter than a@b.c, while most numbers in prose are.
_MIN_CANDIDATE_CHARS = 5
_MATCH_MARKER = "\x01"


class CandidateGenerator(NamedTuple):
    """Defines candidates as the leftmost matches of `pattern` preceded by `lead`. `hint` prefilters the texts."""

    kind: str
    pattern: str
    hint: str = "[0-9]"
    lead: str = ""


_AT_PATTERN = r"(?: ?[\[({]at[\])}] ?| at | @ )"
_DOT_PATTERN = r"(?: ?[\[({]dot[\])}] ?| dot |\.)"
_SECRET_ASSIGNMENT_PATTERN = (
    r"""(?i:passw(?:or)?d|pwd|secret|token|key)"? ?[=:] ?["']?"""
)

# The rule-based generators must come first, in `RULE_BASED_KINDS` order.
CANDIDATE_GENERATORS = (
    CandidateGenerator(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
    ),
    CandidateGenerator("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
    CandidateGenerator("card", r"[0-9](?:[ -]?[0-9])++"),
    CandidateGenerator("phone", r"\+[0-9][ ().0-9-]+[0-9]"),
    CandidateGenerator(
        "email",
        rf"(?<![\w.-])[\w.-]++{_AT_PATTERN}[\w-]++(?:{_DOT_PATTERN}[\w-]++){{1,4}}",
        r"[\[({](at|dot)| (dot|@) ",
    ),
    CandidateGenerator(
        "ip", r"(?<![\w:])[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{0,4}){2,7}(?![\w:])"
    ),
    CandidateGenerator(
        "card",
        r"(?<![\w-])(?:\d{13,19}|\d{4}(?:[ .-]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})\b",
    ),
    CandidateGenerator(
        "phone",
        r"(?<![\w+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\) ?|\d{3}[ .-]?)\d{3}[ .-]?\d{4}\b",
    ),
    CandidateGenerator("phone", r"(?<![\w.+-])0\d{1,4}(?:[ ./-]?\d{2,4}){2,4}\b"),
    CandidateGenerator("national_id", r"(?<![\w-])\d{3}[ -]?\d{2}[ -]?\d{4}(?![\w-])"),
    CandidateGenerator(
        "iban", r"\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?\d{1,3})?\b"
    ),
    CandidateGenerator(
        "birth_date", r"\b(?:\d{1,2}[./-]\d{1,2}[./-]\d{4}|\d{4}-\d{2}-\d{2})\b"
    ),
    CandidateGenerator(
        "secret",
        r"(?<!\w)(?=[A-Za-z_]{0,63}[0-9]|[A-Z]{20})\w{20,64}+(?!\w)",
        "[0-9]|[A-Z]{20}",
    ),
    CandidateGenerator(
        "secret", r"""[^\s"',;]{6,128}+""", "[=:]", _SECRET_ASSIGNMENT_PATTERN
    ),
)


def generate_candidates(text: Column) -> Column:
    """Return all candidate spans in a non-null text, as a `generator` index and `start`/`end` character offsets."""
    prefilters = list(
        dict.fromkeys(generator.hint for generator in CANDIDATE_GENERATORS)
    )

    def apply_generators(inputs: Column) -> Column:
        def split_around_matches(generator: CandidateGenerator) -> Column:
            delimited_text = regexp_replace(
                inputs["text"],
                f"({generator.lead})({generator.pattern})",
                f"$1{_MATCH_MARKER}$2{_MATCH_MARKER}",
            )
            return when(
                inputs["hinted"][prefilters.index(generator.hint)],
                split(delimited_text, _MATCH_MARKER),
            )

        return array(*map(split_around_matches, CANDIDATE_GENERATORS))

    def extract_spans(parts: Column, generator_index: Column) -> Column:
        def build_spans(boundaries: Column) -> Column:
            return transform(
                sequence(lit(1), size(parts) - 1, lit(2)),
                lambda index: struct(
                    generator_index.alias("generator"),
                    boundaries[index].alias("start"),
                    boundaries[index + 1].alias("end"),
                ),
            )

        offsets = prefix_scan(
            transform(parts, lambda part: F.length(part)),
            lambda total, length: total + length,
        )
        return when(size(parts) > 1, let(offsets, build_spans)).otherwise(array())

    sanitized_text = replace(text, lit(_MATCH_MARKER), lit("\x02"))
    inputs = struct(
        sanitized_text.alias("text"),
        array(*map(text.rlike, prefilters)).alias("hinted"),
    )
    candidates = flatten(transform(let(inputs, apply_generators), extract_spans))
    return F.filter(
        candidates, lambda span: span["end"] - span["start"] >= _MIN_CANDIDATE_CHARS
    )


def extract_candidate_features(code_points: Column, candidate: Column) -> Column:
    """Return the candidate span with its `kind`, `features` and `certain` (true for a validated rule match)."""
    generator_index = candidate["generator"]
    start = candidate["start"]
    end = candidate["end"]

    def validate_and_featurize(context: Column) -> Column:
        def build_candidate(is_valid: Column) -> Column:
            features = [
                generator_index,
                is_valid,
                *_format_features(context["value"]),
                *_context_features(context),
            ]
            return struct(
                context["kind"].alias("kind"),
                start.alias("start"),
                end.alias("end"),
                (is_valid & (generator_index < len(RULE_BASED_KINDS))).alias("certain"),
                array(
                    *(least(value.cast("int"), lit(MAX_FEATURE)) for value in features)
                ).alias("features"),
            )

        return let(
            _is_valid_candidate(context["kind"], context["value"]), build_candidate
        )

    candidate_context = struct(
        lit([generator.kind for generator in CANDIDATE_GENERATORS])[
            generator_index
        ].alias("kind"),
        slice_code_points(code_points, start, end).alias("value"),
        lower(slice_code_points(code_points, start - _CONTEXT_CHARS, start)).alias(
            "before"
        ),
        lower(slice_code_points(code_points, end, end + _CONTEXT_CHARS)).alias("after"),
    )
    return let(candidate_context, validate_and_featurize)


def _is_valid_candidate(kind: Column, value: Column) -> Column:
    digits = regexp_replace(value, "[^0-9]", "")
    has_valid_octets = forall(
        split(value, r"\."),
        lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False)),
    )
    return (
        when(kind == "ip", has_valid_octets)
        .when((kind == "card") & F.length(digits).between(13, 19), _passes_luhn(digits))
        .when(kind == "phone", F.length(digits).between(9, 15))
        .otherwise(kind == "email")
    )


def _passes_luhn(digits: Column) -> Column:
    weighted_digits = transform(
        split(reverse(digits), ""),
        lambda digit, index: digit.cast("int") * (1 + index % 2),
    )
    return (
        aggregate(
            weighted_digits,
            lit(0),
            lambda total, n: total + when(n > 9, n - 9).otherwise(n),
        )
        % 10
        == 0
    )


def _format_features(value: Column) -> list[Column]:
    char_patterns = ("[0-9]", "[a-z]", "[A-Z]", " ", "-", r"\.", ":", r"[(\[{]")
    return [
        F.length(value),
        *(regexp_count(value, lit(pattern)) for pattern in char_patterns),
        instr(lit("0123456789+("), left(value, lit(1))),
        size(array_distinct(split(left(value, lit(MAX_FEATURE)), ""))),
    ]


def _context_features(context: Column) -> list[Column]:
    before = context["before"]
    after = context["after"]
    return [
        coalesce(
            *(
                when(context["kind"] == kind, before.rlike(pattern))
                for kind, pattern in CONTEXT_PATTERNS.items()
            )
        ),
        before.rlike(
            rf"(\b({_NON_PII_CONTEXT_PATTERN})\b|[$€£#])\W{{0,3}}((number|no|id|is|was)\W{{1,3}})*\z"
        ),
        after.rlike(_UNITS_PATTERN),
        before.rlike(r"([a-z0-9_/]|[0-9][.,-])\z"),
        after.rlike(r"^([a-z0-9_/]|[.,-][0-9])"),
    ]
