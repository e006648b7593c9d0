"""Tests for the built-in queries against the sample corpus."""

import hashlib
import zlib

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from searoom.llm import queries, statements
from searoom.llm.corpus import SCHEMAS, get_tokenizer_path
from tests.comparing import assert_same_rows, to_pandas
from tests.llm import brute_force


@pytest.fixture(scope="module")
def folder(tmp_path_factory, sample_dir):
    """Write the 0.01 sample plus null and empty texts and near-duplicate vectors, and return its path."""
    path = tmp_path_factory.mktemp("corpus")
    tables = {
        name: pq.read_table(f"{sample_dir(0.01)}/{name}.parquet") for name in SCHEMAS
    }
    noise = np.random.default_rng(1).normal(1, 0.16, (200, 64))
    vectors = tables["embeddings"].to_pylist()[:20] * 10
    extra_rows = {
        "documents": [{"doc_id": -1}, {"doc_id": -2, "text": "", "lang": "en"}],
        "embeddings": [
            row | {"vec_id": ~n, "embedding": row["embedding"] * noise[n]}
            for n, row in enumerate(vectors)
        ],
    }
    for name, table in tables.items():
        extra_table = pa.Table.from_pylist(extra_rows.get(name, []), table.schema)
        pq.write_table(pa.concat_tables([table, extra_table]), path / f"{name}.parquet")
    return str(path)


@pytest.fixture
def beside_documents(spark, folder):
    """Return a function that runs a query and joins its result to the documents, with null texts filled as empty."""
    docs = pq.read_table(f"{folder}/documents.parquet").to_pandas().fillna({"text": ""})

    def run_and_join(query):
        result = to_pandas(query(spark, folder))
        assert sorted(result.doc_id) == sorted(docs.doc_id)
        return result.merge(docs)

    return run_and_join


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


@pytest.mark.parametrize(
    "name", ["near_duplicate_groups", "similar_embeddings", "repeated_lines"]
)
def test_query_matches_reference_sql(spark, folder, name):
    connection = duckdb.connect()
    for table in SCHEMAS:
        connection.read_parquet(f"{folder}/{table}.parquet").create_view(table)
    expected = connection.sql(getattr(statements, name.upper())).to_arrow_table()
    assert_same_rows(getattr(queries, name)(spark, folder), expected)


def test_personal_data(beside_documents):
    for row in beside_documents(queries.personal_data).itertuples():
        spans = [
            ":".join(map(str, span)) for span in brute_force.find_pii_spans(row.text)
        ]
        counts = [
            sum(span.startswith(kind) for span in spans)
            for kind in ("email", "ip", "card", "phone")
        ]
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == counts
        assert row.base_sha256 == sha256(",".join(spans).encode())
        assert [span for span in row.spans.split(",") if span in spans] == spans


def test_repeated_passages(beside_documents):
    result = beside_documents(queries.repeated_passages)
    assert result[
        ["n_bytes", "n_removed", "n_spans", "kept_sha256"]
    ].values.tolist() == [
        [
            len(text.encode()),
            len(text.encode()) - len(kept_bytes),
            len(spans),
            sha256(kept_bytes),
        ]
        for text, (spans, kept_bytes) in zip(
            result.text, brute_force.repeated_passages(result.text, 200)
        )
    ]


def test_token_counts(beside_documents):
    result = beside_documents(queries.token_counts)
    tokenizer = Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json"))
    assert result.n_tokens.tolist() == [
        len(tokenizer.encode(text, add_special_tokens=False)) for text in result.text
    ]
    assert result.over_limit.equals(result.n_tokens > 1024)
    assert result.over_limit.equals(result.fitting_chars < result.text.str.len())


def test_token_round_trip(beside_documents):
    result = beside_documents(queries.token_round_trip)
    bpe = queries.load_multilingual_bpe()
    assert result.decoded_sha256.tolist() == [
        sha256(text.encode()) for text in result.text
    ]
    assert result.ids_sha256.tolist() == [
        sha256(bpe.encode(text)) for text in result.text
    ]


def test_benchmark_leaks(beside_documents, folder):
    result = beside_documents(queries.benchmark_leaks)
    benchmark = pq.read_table(f"{folder}/benchmark.parquet").to_pandas()
    has_exact_match = result.text.map(
        lambda text: any(item in text for item in benchmark.text)
    )
    assert has_exact_match.any() and result.contaminated[has_exact_match].all()
    assert result.contaminated[~has_exact_match].mean() < 0.005


def test_language_id_on_held_out_documents(beside_documents):
    result = beside_documents(queries.languages)
    assert result.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in result.doc_id
    ]
    assert (result.lang_pred == result.lang)[result.held_out].mean() > 0.9
    assert (
        set(result.lang_pred[result.text == ""]) == {"und"}
        and result.score.between(0, 1).all()
    )


def test_toxicity_scores_on_held_out_documents(spark, sample_dir):
    result = to_pandas(queries.toxicity_scores(spark, sample_dir(0.1)))
    assert (
        result.score.between(0, 1).all()
        and (result.predicted == (result.score >= 0.3)).all()
    )
    held_out_df = result[result.held_out].merge(
        pq.read_table(f"{sample_dir(0.1)}/labels.parquet").to_pandas()
    )
    assert held_out_df.predicted[held_out_df.toxic == 1].mean() > 0.95
    assert held_out_df.predicted[held_out_df.toxic == 0].mean() < 0.02


@pytest.mark.parametrize(
    ("query", "name", "label"),
    [
        (queries.languages, "documents", "lang"),
        (queries.toxicity_scores, "labels", "toxic"),
    ],
)
def test_held_out_labels_do_not_affect_predictions(
    spark, sample_dir, tmp_path, query, name, label
):
    for table in ("documents", "labels"):
        df = pq.read_table(f"{sample_dir(0.001)}/{table}.parquet").to_pandas()
        if table == name:
            held_out = [
                zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in df.doc_id
            ]
            df.loc[held_out, label] = df[label].max()
        df.to_parquet(tmp_path / f"{table}.parquet")
    assert_same_rows(query(spark, str(tmp_path)), query(spark, sample_dir(0.001)))
