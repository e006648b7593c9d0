"""End-to-end tests for the corpus pipeline. The toxic word used in the test data is made up."""

import numpy as np
import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from searoom.llm.corpus import SCHEMAS, read_corpus
from searoom.llm.queries import load_multilingual_bpe
from tests.llm.builders import replace_random_words, random_text

FOOTER = "Subscribe to our letter"
# Appended after the labelled documents (300 clean and 90 toxic).
INJECTED_TEXTS = {
    400: f"{random_text(1, 12)} grobnik",
    **{410 + n: f"{random_text(410 + n, 20)}\n{FOOTER}" for n in range(10)},
    420: FOOTER,
    430: random_text(430, 120),
    431: random_text(430, 120),
    432: replace_random_words(random_text(430, 120), 1, 1),
    # The first of these near-duplicates is toxic, so the second is retained.
    440: f"{random_text(440, 60)} grobnik",
    441: random_text(440, 60),
    # These two become duplicates once the footer is removed.
    450: f"{random_text(450, 6)}\n{FOOTER}",
    451: random_text(450, 6),
    460: f"{random_text(460, 10)} {replace_random_words(random_text(999, 30), 1, 1)}",
    470: None,
    471: "",
    472: f"{random_text(2, 12)} " * 20_000,
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    texts = {
        n: random_text(n, 12) + " grobnik" * (n >= 300) for n in range(390)
    } | INJECTED_TEXTS
    tables = {
        "documents": [
            (n, text, None, "web", len(text or ""))
            for n, text in [*texts.items(), (0, texts[0])]
        ],
        "labels": [(n, None, int(n >= 300)) for n in range(390)],
        "benchmark": [(1, random_text(999, 30))],
    }
    path = tmp_path_factory.mktemp("pipeline")
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(
            f"{path}/{name}.parquet"
        )
    return str(path)


def test_each_stage_consumes_previous_stage_output(spark, folder):
    rows = corpus_pipeline.run(spark, folder).collect()
    bpe = load_multilingual_bpe()
    assert sorted(row.doc_id for row in rows) == [
        *range(300),
        *range(410, 421),
        430,
        441,
        450,
        470,
        471,
        472,
    ]
    assert all(
        row.lossless and row.n_tokens == len(np.frombuffer(row.token_ids, "<u4"))
        for row in rows
    )
    texts = {row.doc_id: bpe.decode(row.token_ids).decode() for row in rows}
    assert [texts[doc_id] for doc_id in (410, 420, 470, 472)] == [
        random_text(410, 20),
        "",
        "",
        INJECTED_TEXTS[472],
    ]


def test_drop_boilerplate_updates_lengths_and_preserves_nulls(spark, folder):
    docs = corpus_pipeline.drop_boilerplate(
        spark, read_corpus(spark, folder, "documents"), folder
    )
    actual = {row.doc_id: (row.text, row.n_chars) for row in docs.collect()}
    assert [actual[doc_id] for doc_id in (410, 420, 470)] == [
        (random_text(410, 20), len(random_text(410, 20))),
        ("", 0),
        (None, 0),
    ]


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_empty_input_and_null_row_with_conflicting_columns(
    spark, folder, name, stage
):
    null_df = spark.createDataFrame([(None,) * 5], SCHEMAS["documents"])
    conflicting_df = null_df.withColumns(
        dict.fromkeys(["score", "kept_text", "kept", "key", "token_ids"], lit("x"))
    )
    for docs, n_rows in ((conflicting_df, 1), (null_df.limit(0), 0)):
        result = stage(spark, docs, folder)
        assert len(result.collect()) == n_rows
        assert name == "byte_bpe" or result.dtypes == null_df.dtypes
