"""Access to corpus tables, stored as `<name>.parquet` in one data directory, and to tokenizer files."""

import os

from pyspark.sql import DataFrame, SparkSession

from searoom.errors import MissingInputError
from searoom.sources.inputs import input_path
from searoom.sources.tables import read_parquet

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "embeddings": "vec_id bigint, embedding array<double>, label bigint",
}


def read_corpus(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table with its declared schema, upcasting narrower numeric types."""
    return read_parquet(spark, input_path(data_dir, table_name), SCHEMAS[table_name])


def get_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return a vocabulary's path in `tokenizer_dir` (default `$TOKENIZER_DIR`). Executors do not need the file."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise MissingInputError(
            f"Set TOKENIZER_DIR to the folder that holds {filename}"
        )
    return os.path.join(tokenizer_dir, filename)
