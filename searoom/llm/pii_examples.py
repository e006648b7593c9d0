"""Training sentences for PII detection, for users without labelled data. All values are synthetic."""

from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    create_map,
    length,
    lit,
    pmod,
    split,
    struct,
    substring,
    transform,
    when,
)

# Each placeholder in a mask is replaced by a random character from its character set.
_MASK_CHARSETS = {
    "#": "0123456789",
    "%": "23456789",
    "^": "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "&": "0123456789abcdef",
    "*": "abcdefghijklmnopqrstuvwxyz",
}

_NEUTRAL_TEMPLATES = (
    "{}",
    "and then {} was all it said",
    "We wrote it down. {} Nothing else.",
    "see ({}), as above",
    "a\n{}\nb",
)
_ADJACENT_NUMBER_TEMPLATES = (
    "so 555-0142 {} and on",
    "with {} 4000123412341234 too",
    "at 192.0.2.17 {} 198.51.100.4",
)
_IDENTIFIER_TEMPLATES = (
    "order number {} has shipped",
    "Invoice no. {}",
    "tracking id: {}.",
    "serial {} is",
    "SKU {}",
    "ref {},",
)
_QUANTITY_TEMPLATES = (
    "a total of {} bytes",
    "it cost ${} then",
    "some {} people came",
    "took {} ms",
    "timestamp {} in the log",
)
_PATH_TEMPLATES = ("/items/{}/view", "file_{}_final", "x{}y")

_CARD_MASKS = (
    "4###############",
    "5###############",
    "4### #### #### ####",
    "5###-####-####-####",
    "37## ###### #####",
)
_PHONE_MASKS = (
    "(%##) %##-####",
    "%##-%##-####",
    "%##.%##.####",
    "+1 (%##) %##-####",
    "0# ## ## ## ##",
    "0%# #### ####",
)
_DATE_MASKS = ("1#/0%/19##", "2#.0%.19##", "19##-0%-1#", "%/1#/200#", "201#-11-0%")
_NUMBER_MASKS = (
    "%########",
    "%#########",
    "1############",
    "978##########",
    "1#################",
    "%" + "#" * 21,
)

# Each entry is (PII kind, value masks, sentence templates). A kind of None marks hard negatives that resemble PII.
_EXAMPLE_SPECS = (
    (
        "email",
        ("****.##@*****.example", "******@mail#.example.com"),
        (*_NEUTRAL_TEMPLATES, "write to {} today"),
    ),
    (
        "email",
        (
            "***** [at] example [dot] org",
            "****(at)example.com",
            "**** at example dot net",
        ),
        (*_NEUTRAL_TEMPLATES, "mail {}"),
    ),
    (
        None,
        ("look at example.com", "meet at noon.then", "hosted at ****.example.org"),
        ("{} on the dot sharp",),
    ),
    (
        "ip",
        ("1##.%#.1##.#", "2001:db8:&&&&::&&&", "2001:db8:&&:&&&&:&:&&&&:&&&:&&&&"),
        (*_NEUTRAL_TEMPLATES, "login from {}"),
    ),
    (
        None,
        ("1#:3#:4#", "%:0#:2#", "%.1#.%###.##", "9##.7##.###.###", "1:%:%"),
        (*_NEUTRAL_TEMPLATES, "version {} is out"),
    ),
    (
        "card",
        _CARD_MASKS,
        (
            *_NEUTRAL_TEMPLATES,
            *_ADJACENT_NUMBER_TEMPLATES,
            "my card is {}.",
            "Visa: {} exp",
        ),
    ),
    (
        "card",
        ("400000000000####", "555555555555555#"),
        (*_NEUTRAL_TEMPLATES, *_ADJACENT_NUMBER_TEMPLATES),
    ),
    (
        None,
        _CARD_MASKS,
        (*_IDENTIFIER_TEMPLATES, *_PATH_TEMPLATES, "pi is not 3.{} at all"),
    ),
    (
        None,
        (
            "0000 0000 0000 0000",
            "19## 19## 20## 20##",
            "# # # ## ## ## ## ### ###",
            "### ### ###",
        ),
        _NEUTRAL_TEMPLATES,
    ),
    (
        "phone",
        _PHONE_MASKS,
        (*_NEUTRAL_TEMPLATES, *_ADJACENT_NUMBER_TEMPLATES, "call me on {}.", "Tel. {}"),
    ),
    (
        "phone",
        ("%#########", "0%#########", "0%##/######"),
        ("phone: {}", "call {} now", "mobile {}.", "Fax {}"),
    ),
    (
        None,
        (*_PHONE_MASKS[1:3], "0%#########", "###-##-####"),
        (*_IDENTIFIER_TEMPLATES, *_PATH_TEMPLATES),
    ),
    (
        None,
        (
            *_NUMBER_MASKS,
            "##",
            "19##",
            "%##",
            "+%.##",
            "+1 (#)#",
            "0%###",
            "978-#-##-######-#",
        ),
        (*_NEUTRAL_TEMPLATES, *_QUANTITY_TEMPLATES),
    ),
    (None, _NUMBER_MASKS, _IDENTIFIER_TEMPLATES),
    ("national_id", ("9##-##-####",), (*_NEUTRAL_TEMPLATES, "SSN: {}")),
    (
        "national_id",
        ("9########", "9## ## ####"),
        ("SSN {}", "social security number is {}.", "taxpayer id {}"),
    ),
    (
        "iban",
        ("DE## #### #### #### #### ##", "GB##ABCD##############", "ES" + "#" * 22),
        (*_NEUTRAL_TEMPLATES, "IBAN {}."),
    ),
    (
        None,
        ("XK##^^^^^^^^", "AB##########"),
        (*_NEUTRAL_TEMPLATES, *_IDENTIFIER_TEMPLATES),
    ),
    (
        "birth_date",
        _DATE_MASKS,
        ("born on {} in", "Date of birth: {}", "DOB {}.", "geboren am {}"),
    ),
    (None, _DATE_MASKS, (*_NEUTRAL_TEMPLATES, "published {} by", "due on {}.")),
    (
        "secret",
        ("&" * 18, "&" * 40, "****##^^!", "^" * 24),
        ("password={} and", 'token = "{}" or', "api_key: {}"),
    ),
    ("secret", ("AKIA" + "^" * 16,), _NEUTRAL_TEMPLATES),
    (
        None,
        ("&" * 40, "&" * 32, "******_*******_v#_*****"),
        (*_NEUTRAL_TEMPLATES, "commit {} fixes", "checksum: {}"),
    ),
    (
        None,
        ("required", "missing", "string", "${TOKEN}"),
        ("password: {}", "token = {}", "the key: {} is"),
    ),
)


def generate_example_sentences(spark: SparkSession, per_pattern: int = 16) -> DataFrame:
    """Generate `text` and ground-truth `spans`, with `per_pattern` random examples per mask and template pair."""
    patterns = [
        "\t".join([kind or "", mask, *template.split("{}")])
        for kind, masks, templates in _EXAMPLE_SPECS
        for mask, template in product(masks, templates)
    ]
    pattern_array = split(lit("\v".join(patterns)), "\v")
    df = spark.range(len(patterns) * per_pattern)
    df = df.withColumn("pattern", split(pattern_array[col("id") % len(patterns)], "\t"))
    kind, mask, prefix, suffix = (col("pattern")[index] for index in range(4))
    start = length(prefix)
    end = length(prefix) + length(mask)
    spans = when(
        kind != "",
        array(struct(kind.alias("kind"), start.alias("start"), end.alias("end"))),
    )
    return df.select(
        concat(prefix, _fill_mask(mask, col("id")), suffix).alias("text"),
        spans.alias("spans"),
    )


def _fill_mask(mask: Column, seed: Column) -> Column:
    charsets = create_map(
        *(lit(item) for entry in _MASK_CHARSETS.items() for item in entry)
    )

    def sample_char(mask_char: Column, index: Column) -> Column:
        choices = coalesce(charsets[mask_char], mask_char)
        return substring(choices, pmod(F.hash(seed, index), length(choices)) + 1, 1)

    return array_join(transform(split(mask, ""), sample_char), "")
