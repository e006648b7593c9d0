"""From raw documents to token ids for training: filter, deduplicate, decontaminate, encode.

Each stage takes the previous stage's output and the data directory, which holds labels and benchmarks.
All stages except the last return documents. Extra columns are dropped, nulls in any column pass through,
and empty input yields empty output. Duplicate rows are processed identically until near dedup keeps one of them.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from searoom.llm.byte_bpe import round_trip
from searoom.llm.corpus import read_corpus
from searoom.llm.decontamination import decontaminate
from searoom.llm.frames import sanitize_text_column
from searoom.llm.line_dedup import drop_repeated_lines
from searoom.llm.near_duplicates import drop_near_duplicates
from searoom.llm.queries import TOXIC_SCORE, load_multilingual_bpe, train_toxicity_model
from searoom.llm.toxicity import score_toxicity
from searoom.session import build_session
from searoom.sources.workspace import new_run_folder

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the `sf_dir` labels. Null and empty texts are kept."""
    scored = score_toxicity(docs.select(*COLUMNS), train_toxicity_model(spark, sf_dir))
    return scored.filter(col("score") < TOXIC_SCORE).select(*COLUMNS)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in ten or more documents, and recompute `n_chars` for modified documents.

    Every document is kept, even if all of its lines are removed. Null text stays null.
    """
    is_modified = col("n_dropped") > 0
    updates = {
        "text": when(is_modified, col("kept_text")).otherwise(col("text")),
        "n_chars": when(is_modified, length("kept_text")).otherwise(col("n_chars")),
    }
    return (
        drop_repeated_lines(docs.select(*COLUMNS)).withColumns(updates).select(*COLUMNS)
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate each near-duplicate group to one row with the smallest id. Texts without words are all kept."""
    return drop_near_duplicates(docs.select(*COLUMNS))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the `sf_dir` benchmark. Null and empty texts are kept."""
    return decontaminate(docs.select(*COLUMNS), read_corpus(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as packed `token_ids` and flag whether it decodes losslessly. Null is treated as empty."""
    encoded = round_trip(docs.select(*COLUMNS), load_multilingual_bpe())
    is_lossless = col("decoded") == sanitize_text_column("text").cast("binary")
    return encoded.select(
        "doc_id",
        "lang",
        "source",
        "n_tokens",
        "token_ids",
        is_lossless.alias("lossless"),
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_boilerplate),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", drop_contaminated),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, writing each stage's output to the cluster's shared directory."""
    run_dir = new_run_folder(spark, "corpus")
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{run_dir}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{run_dir}/{name}")
    return docs


def main() -> None:
    """Run the pipeline from the command line or spark-submit."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="new Parquet folder for the token ids")
    args = parser.parse_args()
    run(build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
