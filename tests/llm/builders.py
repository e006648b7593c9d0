"""Builders for small test corpora of randomly generated words."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession


def words(seed: int, n_words: int, alphabet: str = "abcdefghiklmnoprstu") -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(n_words)]


def random_text(
    seed: int, n_words: int = 60, alphabet: str = "abcdefghiklmnoprstu"
) -> str:
    return " ".join(words(seed, n_words, alphabet))


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Replace `n_edits` randomly chosen words in the text."""
    tokens = text.split()
    for index, word in zip(
        random.Random(seed).sample(range(len(tokens)), n_edits),
        words(-seed - 10**6, n_edits),
    ):
        tokens[index] = word
    return " ".join(tokens)


def documents(
    spark: SparkSession, texts: list, ids: list | None = None, **columns: list
) -> DataFrame:
    """Build a DataFrame of `doc_id` and `text`, with a unique `row` number to distinguish duplicates."""
    row_numbers = pa.array(range(len(texts)), pa.int64())
    doc_ids = row_numbers if ids is None else pa.array(ids, pa.int64())
    table = pa.table(
        {
            "row": row_numbers,
            "doc_id": doc_ids,
            "text": pa.array(texts, pa.string()),
            **columns,
        }
    )
    return spark.createDataFrame(table).repartition(3)


def collect_ordered(df: DataFrame, *columns: str) -> list:
    """Collect the values of one column, or tuples of several columns, ordered by `row`."""
    records = [
        row[1:]
        for row in sorted(df.select("row", *columns).collect(), key=lambda row: row[0])
    ]
    return [values[0] for values in records] if len(columns) == 1 else records
