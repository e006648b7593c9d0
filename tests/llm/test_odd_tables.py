"""Test that every operator handles empty tables, nulls, duplicate rows and column name collisions."""

import pytest
from pyspark.sql.functions import col, lit

from searoom.llm.byte_bpe import round_trip
from searoom.llm.decontamination import decontaminate, flag_contaminated
from searoom.llm.language_id import NetworkSettings, fit_network, identify_languages
from searoom.llm.line_dedup import drop_repeated_lines
from searoom.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from searoom.llm.personal_data import find_personal_data
from searoom.llm.queries import load_multilingual_bpe
from searoom.llm.repeated_passages import remove_repeated_passages
from searoom.llm.similar_vectors import group_similar_vectors
from searoom.llm.token_counts import count_tokens
from searoom.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.builders import documents, random_text

ADDED_COLUMNS = {
    "near_duplicates": ["n_shingles", "component_id", "kept"],
    "personal_data": ["pii", "redacted_text"],
    "similar_vectors": ["n_links", "component_id", "kept"],
    "repeated_passages": ["removed_spans", "kept_bytes"],
    "token_counts": ["n_tokens", "fitting_chars"],
    "decontamination": ["contaminated", "leaks"],
    "language_id": ["lang_pred", "score"],
    "line_dedup": ["n_lines", "n_dropped", "kept_text"],
    "toxicity": ["score", "worst_word"],
    "byte_bpe": ["token_ids", "n_tokens", "decoded"],
}
INTERNAL_COLUMN_NAMES = [
    "key",
    "ID",
    "node",
    "class",
    "finding",
    "finding_key",
    "found",
    "places",
    "spans",
    "given",
    "a.b",
]


def benchmark(docs):
    return docs.select(col("doc_id").alias("item_id"), "text").filter("item_id = 1")


@pytest.fixture
def operators(span_model, counter):
    return {
        "near_duplicates": group_near_duplicates,
        "personal_data": lambda docs: find_personal_data(docs, span_model),
        "similar_vectors": lambda docs: group_similar_vectors(docs, id_column="doc_id"),
        "repeated_passages": remove_repeated_passages,
        "token_counts": lambda docs: count_tokens(docs, counter),
        "decontamination": lambda docs: flag_contaminated(docs, benchmark(docs)),
        "language_id": lambda docs: identify_languages(
            docs, fit_network(docs, NetworkSettings(steps=2))
        ),
        "line_dedup": lambda docs: drop_repeated_lines(docs, min_documents=2),
        "toxicity": lambda docs: score_toxicity(docs, fit_toxicity(docs)),
        "byte_bpe": lambda docs: round_trip(docs, load_multilingual_bpe()),
    }


@pytest.fixture
def odd_rows(spark):
    docs = documents(
        spark,
        [random_text(1), random_text(1), random_text(2), None, ""],
        ids=[1, 1, None, 2, 2],
        lang=["a", "a", None, "b", None],
        toxic=[1, 1, 0, None, 0],
        label=[1, 1, None, 1, 1],
        embedding=[[1.0], [1.0], [1.0], None, []],
    )
    return docs.select(
        "*", *(lit("mine").alias(name) for name in INTERNAL_COLUMN_NAMES)
    )


@pytest.mark.parametrize("name", ADDED_COLUMNS)
def test_preserves_input_and_overwrites_conflicting_columns(operators, odd_rows, name):
    conflicting_df = odd_rows.select(
        "*", *(lit("stale").alias(column.upper()) for column in ADDED_COLUMNS[name])
    )
    result = operators[name](conflicting_df)
    assert result.columns == odd_rows.columns + ADDED_COLUMNS[name]
    rows = sorted(result.collect(), key=lambda row: row[0])
    assert [row[: len(odd_rows.columns)] for row in rows] == sorted(
        odd_rows.collect(), key=lambda row: row[0]
    )
    assert rows[0][1:] == rows[1][1:]
    assert not any("stale" in tuple(row) for row in rows)


@pytest.mark.parametrize("name", ADDED_COLUMNS)
def test_empty_input_returns_empty_result(operators, odd_rows, name):
    result = operators[name](odd_rows.limit(0))
    assert (result.columns, result.collect()) == (
        odd_rows.columns + ADDED_COLUMNS[name],
        [],
    )


@pytest.mark.parametrize("name", ["line_dedup", "byte_bpe"])
def test_invalid_utf8_bytes_are_replaced(spark, operators, name):
    # Synthetic text with a deliberately invalid UTF-8 byte.
    docs = spark.range(1).selectExpr("id doc_id", "string(x'61ff62') text")
    assert (
        operators[name](docs)
        .select(col(ADDED_COLUMNS[name][-1]).cast("string"))
        .first()[0]
        == "a\ufffdb"
    )


def test_filters_do_not_modify_retained_rows(odd_rows):
    docs = (
        odd_rows.withColumn("kept", lit("mine"))
        .withColumn("leaking", lit("mine"))
        .drop("row")
    )
    input_rows = docs.collect()
    for result, n_rows in (
        (drop_near_duplicates(docs), 4),
        (decontaminate(docs, benchmark(docs)), 3),
    ):
        assert result.columns == docs.columns
        assert [row in input_rows for row in result.collect()] == [True] * n_rows
