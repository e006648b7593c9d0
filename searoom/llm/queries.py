"""Queries that run the operators on the tables in a data directory and return compact, auditable results."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    col,
    concat_ws,
    crc32,
    get,
    length,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from searoom.llm import byte_bpe
from searoom.llm.corpus import read_corpus, get_tokenizer_path
from searoom.llm.decontamination import flag_contaminated
from searoom.llm.frames import sanitize_text_column
from searoom.llm.language_id import fit_network, identify_languages
from searoom.llm.line_dedup import drop_repeated_lines
from searoom.llm.near_duplicates import group_near_duplicates
from searoom.llm.personal_data import find_personal_data, fit_span_model
from searoom.llm.pii_candidates import PII_KINDS, RULE_BASED_KINDS
from searoom.llm.pii_examples import generate_example_sentences
from searoom.llm.repeated_passages import remove_repeated_passages
from searoom.llm.similar_vectors import group_similar_vectors
from searoom.llm.token_counts import PrefixCounter, count_tokens
from searoom.llm.toxicity import (
    ToxicityModel,
    fit_toxicity,
    score_toxicity,
    with_labels,
)

CONTEXT_TOKENS = 1024
TOXIC_SCORE = 0.3


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents at Jaccard similarity >= 0.75 on five-word shingles and flag each group's representative."""
    return group_near_duplicates(_read_documents(spark, data_dir)).select(
        "doc_id", "n_shingles", "component_id", "kept"
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PII per document: counts and a digest of rule matches, plus all rule- and model-detected spans."""
    pii_df = find_personal_data(
        _read_documents(spark, data_dir),
        fit_span_model(generate_example_sentences(spark)),
    )
    rule_spans = F.filter("pii", lambda span: span["certain"])

    def count_rule_spans(kind: str) -> Column:
        return (
            size(F.filter(rule_spans, lambda span: span["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    span_columns = sha2(_format_spans(rule_spans), 256).alias(
        "base_sha256"
    ), _format_spans(col("pii")).alias("spans")
    return pii_df.select(
        "doc_id", *map(count_rule_spans, RULE_BASED_KINDS), *span_columns
    )


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster vectors within each label at cosine similarity 0.98, with edge counts and a representative flag."""
    clustered_df = group_similar_vectors(read_corpus(spark, data_dir, "embeddings"))
    return clustered_df.select("vec_id", "n_links", "component_id", "kept")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document statistics after removing every 200-byte substring that is duplicated in the corpus."""
    return remove_repeated_passages(_read_documents(spark, data_dir)).select(
        "doc_id",
        _n_bytes().alias("n_bytes"),
        (_n_bytes() - length("kept_bytes")).alias("n_removed"),
        size("removed_spans").cast("bigint").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, whether it exceeds a 1024-token context, and how many characters fit."""
    counter = PrefixCounter(get_tokenizer_path("byte_bpe_50k.json"))
    return count_tokens(
        _read_documents(spark, data_dir), counter, budgets=[CONTEXT_TOKENS]
    ).select(
        "doc_id",
        _n_bytes().alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
        col("fitting_chars")[0].alias("fitting_chars"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item within 10% edit distance, and report the closest such item."""
    flagged_df = flag_contaminated(
        _read_documents(spark, data_dir), read_corpus(spark, data_dir, "benchmark")
    )
    closest_match = get("leaks", 0)
    return flagged_df.select(
        "doc_id",
        "contaminated",
        size("leaks").cast("bigint").alias("n_items"),
        closest_match["item_id"].alias("closest_item"),
        closest_match["distance"].alias("edit_distance"),
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a network trained on all but the 25% held-out split."""
    docs = read_corpus(spark, data_dir, "documents")
    network = fit_network(docs.filter(~_is_held_out()))
    return identify_languages(docs, network).select(
        "doc_id", _is_held_out().alias("held_out"), "lang_pred", "score"
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document statistics after removing lines that appear in ten or more documents."""
    cleaned_df = drop_repeated_lines(_read_documents(spark, data_dir))
    return cleaned_df.select(
        "doc_id", "n_lines", "n_dropped", sha2("kept_text", 256).alias("kept_sha256")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the labels of the 25% held-out split."""
    scored_df = score_toxicity(
        _read_documents(spark, data_dir), train_toxicity_model(spark, data_dir)
    )
    predicted = (col("score") >= TOXIC_SCORE).cast("int")
    return scored_df.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded bytes."""
    return byte_bpe.round_trip(
        _read_documents(spark, data_dir), load_multilingual_bpe()
    ).select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labelled documents in `data_dir`, excluding the 25% held-out split."""
    labels = read_corpus(spark, data_dir, "labels").filter(~_is_held_out())
    return fit_toxicity(with_labels(_read_documents(spark, data_dir), labels))


def load_multilingual_bpe() -> byte_bpe.ByteBpe:
    """Load the BPE vocabulary used to tokenize the corpus for training."""
    return byte_bpe.ByteBpe.from_file(get_tokenizer_path("byte_bpe_multi_50k.tiktoken"))


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus(spark, data_dir, "documents").select("doc_id", "text")


def _is_held_out() -> Column:
    """Flag the 25% of ids held out for evaluation. A null id gives null, so its row is in neither split."""
    return crc32(col("doc_id").cast("string")) % 4 == 2


def _n_bytes() -> Column:
    return octet_length(sanitize_text_column("text")).cast("bigint")


def _format_spans(spans: Column) -> Column:
    """Format spans as comma-separated kind:start:end entries, in `PII_KINDS` order and then by offset."""
    kinds = lit(list(PII_KINDS))
    ranked_spans = transform(
        spans,
        lambda span: struct(array_position(kinds, span["kind"]), span.alias("at")),
    )
    sorted_spans = sort_array(ranked_spans)["at"]
    return array_join(
        transform(
            sorted_spans,
            lambda span: concat_ws(":", span["kind"], span["start"], span["end"]),
        ),
        ",",
    )
