"""PII detection and redaction: regexes generate candidate spans, and boosted trees classify them.

Rule matches that pass validation (see `pii_candidates`) are always treated as PII. Other candidates are scored
on format and context features, and accepted if they meet the calibrated threshold for their kind. Inference
is a single projection of built-in functions, with no shuffle and no Python on the executors.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    create_map,
    element_at,
    exists,
    format_string,
    greatest,
    inline,
    length,
    lit,
    size,
    sort_array,
    struct,
    transform,
    upper,
    when,
    xxhash64,
)

from searoom.llm.boosting import BoostedTrees, Tree
from searoom.llm.expressions import (
    slice_code_points,
    encode_code_points,
    let,
    prefix_scan,
)
from searoom.llm.frames import column, sanitize_text_column
from searoom.llm.pii_candidates import (
    PII_KINDS,
    extract_candidate_features,
    generate_candidates,
)

# Higher than any probability, so a kind with this threshold is detected only by its rule.
_UNREACHABLE_THRESHOLD = 2.0


@dataclass(frozen=True)
class SpanModel:
    """A boosted-tree span classifier with a minimum acceptance probability for each PII kind."""

    trees: BoostedTrees
    thresholds: dict[str, float]


def fit_span_model(
    labelled_df: DataFrame, min_precision: float = 0.98, max_candidates: int = 30_000
) -> SpanModel:
    """Train a span classifier on `text` and its ground-truth `spans` (`kind`, `start`, `end`; null if none).

    See `generate_example_sentences` for example input. At most `max_candidates` candidates are sampled, and 75%
    of them train the trees. The held-out 25% calibrate each kind's threshold to the lowest value that meets
    `min_precision`. Kinds with no held-out positives are detected only by their rules.
    """
    candidates = labelled_df.select(
        "text",
        "spans",
        inline(
            _map_candidates(sanitize_text_column("text"), lambda candidate: candidate)
        ),
    )
    is_positive = exists(
        "spans",
        lambda span: _span_key(span) == _span_key(struct("kind", "start", "end")),
    )
    sample_hash = xxhash64("text", "start", "end", "features").alias("lot")
    candidates = candidates.select(
        sample_hash,
        "kind",
        "features",
        coalesce(is_positive, lit(False)).alias("label"),
    )
    sample = candidates.orderBy("lot", "label").limit(max_candidates).collect()
    hashes, kinds, features, labels = (
        np.array([row[index] for row in sample]) for index in range(4)
    )
    held_out = hashes % 4 == 0
    if held_out.all():
        return SpanModel(
            BoostedTrees([Tree([0], [0], [0.0, 0.0])]),
            dict.fromkeys(PII_KINDS, _UNREACHABLE_THRESHOLD),
        )

    trees = BoostedTrees.fit(features[~held_out], labels[~held_out])
    scores = trees.probabilities(features)
    calibration_masks = {kind: held_out & (kinds == kind) for kind in PII_KINDS}
    return SpanModel(
        trees,
        {
            kind: calibrate_threshold(scores[mask], labels[mask], min_precision)
            for kind, mask in calibration_masks.items()
        },
    )


def calibrate_threshold(
    scores: np.ndarray, labels: np.ndarray, min_precision: float
) -> float:
    """Return the threshold that maximizes recall at `min_precision`, set midway to the next lower score."""
    for score in np.unique(scores[labels]):
        if labels[scores >= score].mean() >= min_precision:
            return float(score + scores[scores < score].max(initial=0)) / 2
    return _UNREACHABLE_THRESHOLD


def find_personal_data(
    docs: DataFrame, model: SpanModel, text_column: str = "text"
) -> DataFrame:
    """Add `pii`, the PII spans in the full text, and `redacted_text`, with those spans replaced by `[KIND]`.

    Each span has `kind`, `start` and `end` (character offsets, end exclusive), `certain` (a validated rule match)
    and `score`. Spans are sorted by start, longest first. A span that is not `certain` is dropped if another
    contains it; for identical ranges, the highest-scoring span is kept. Overlapping spans are redacted together,
    using the kind of the first. Null and empty texts have no spans and are returned unchanged.
    All rows are preserved, including duplicates, as are input columns unless an output column has the same name.
    Empty input gives empty output.
    """
    thresholds = create_map(
        *(lit(item) for entry in model.thresholds.items() for item in entry)
    )

    def score_candidate(candidate: Column) -> Column:
        score = when(candidate["certain"], 1.0).otherwise(
            model.trees.probability(candidate["features"])
        )
        return candidate.dropFields("features").withField("score", score)

    candidates = _map_candidates(sanitize_text_column(text_column), score_candidate)
    accepted_spans = F.filter(
        candidates,
        lambda span: span["certain"] | (span["score"] >= thresholds[span["kind"]]),
    )
    pii_df = docs.withColumn(
        "pii", let(_sort_spans(accepted_spans), _drop_covered_spans)
    )
    return pii_df.withColumn("redacted_text", redact(column(text_column), col("pii")))


def redact(text: Column, spans: Column) -> Column:
    """Replace the spans in `text` with `[KIND]` placeholders. `spans` must be sorted by start offset."""

    def replace_spans(inputs: Column) -> Column:
        code_points = inputs["points"]
        max_ends = inputs["covered"]

        def build_segment(span: Column, index: Column) -> Column:
            placeholder = format_string("[%s]", upper(span["kind"]))
            preceding_text = slice_code_points(
                code_points, max_ends[index], span["start"]
            )
            return when(
                span["start"] >= max_ends[index], concat(preceding_text, placeholder)
            )

        trailing_text = slice_code_points(
            code_points, element_at(max_ends, -1), length(text)
        )
        return concat(array_join(transform(spans, build_segment), ""), trailing_text)

    inputs = struct(
        encode_code_points(text).alias("points"),
        _running_max_end(spans).alias("covered"),
    )
    return when(size(spans) > 0, let(inputs, replace_spans)).otherwise(text)


def _map_candidates(text: Column, function: Callable[[Column], Column]) -> Column:
    def transform_candidates(candidates: Column) -> Column:
        code_points = when(size(candidates) > 0, encode_code_points(text))
        return let(
            code_points,
            lambda bound_code_points: transform(
                candidates,
                lambda span: let(
                    extract_candidate_features(bound_code_points, span), function
                ),
            ),
        )

    return let(generate_candidates(text), transform_candidates)


def _span_key(span: Column) -> Column:
    return concat_ws(":", span["kind"], span["start"], span["end"])


def _sort_spans(spans: Column) -> Column:
    def with_sort_key(span: Column) -> Column:
        return struct(
            span["start"],
            -span["end"],
            ~span["certain"],
            -span["score"],
            span.alias("span"),
        )

    return sort_array(transform(spans, with_sort_key))["span"]


def _drop_covered_spans(spans: Column) -> Column:
    def filter_spans(max_ends: Column) -> Column:
        return F.filter(
            spans, lambda span, index: span["certain"] | (span["end"] > max_ends[index])
        )

    return let(_running_max_end(spans), filter_spans)


def _running_max_end(spans: Column) -> Column:
    """Return the maximum end offset of the first i spans, for i from 0 through the number of spans."""
    return prefix_scan(spans["end"], lambda max_end, end: greatest(max_end, end))
