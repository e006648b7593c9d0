"""Tests that hot keys are split across tasks, even with broadcasting and AQE skew joins disabled."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, spark_partition_id

from searoom.llm import decontamination, lookups, salting
from searoom.llm.decontamination import decontaminate, flag_contaminated
from searoom.llm.near_duplicates import group_near_duplicates
from searoom.llm.repeated_passages import remove_repeated_passages
from searoom.llm.salting import join_salted, join_totals
from searoom.llm.similar_vectors import group_similar_vectors
from tests.llm.builders import documents, random_text


@pytest.fixture(autouse=True)
def unaided(configured, monkeypatch):
    monkeypatch.setattr(lookups, "MAX_BROADCAST_BYTES", -1)
    monkeypatch.setattr(salting, "SALT_ROWS", 25)
    monkeypatch.setattr(decontamination, "BLOCK_CHARS", 500)
    settings = {
        "spark.sql.adaptive.skewJoin.enabled": False,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    with configured(settings):
        yield


@pytest.fixture
def skewed(spark):
    """Build a DataFrame with 60% key 0 and 20% null keys. `salt` checks for collisions with internal columns."""
    key_expr = "case when id % 5 < 3 then 0 when id % 5 = 3 then id div 10 + 1 end"
    return spark.range(2000).selectExpr("id", f"{key_expr} key", "'mine' salt")


def benchmark(spark, n_items: int):
    return spark.createDataFrame(
        [(n, random_text(100 + n, 40)) for n in range(n_items)],
        "item_id bigint, text string",
    )


def largest_partition_fraction(df) -> float:
    sizes = [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def collect_sorted_by_id(df) -> list[dict]:
    return [row.asDict() for row in df.orderBy("id").collect()]


def test_join_totals_matches_plain_join_with_balanced_partitions(skewed):
    totals = (
        skewed.groupBy("key")
        .agg(count("*").alias("size"), F.min("id").alias("first"))
        .filter("first < 1000")
    )
    joined = join_totals(skewed, totals, "key", "size", spread="id")
    assert collect_sorted_by_id(joined) == collect_sorted_by_id(
        skewed.join(totals, "key")
    )
    assert largest_partition_fraction(joined) < 0.3


@pytest.mark.parametrize("claimed", [None, 1, 500])
def test_inaccurate_counts_do_not_affect_join_result(skewed, claimed):
    totals = skewed.select("key", lit(claimed).cast("bigint").alias("size")).distinct()
    assert collect_sorted_by_id(
        join_totals(skewed, totals, "key", "size", spread="id")
    ) == collect_sorted_by_id(skewed.join(totals, "key"))


@pytest.mark.parametrize(
    ("how", "first_key"), [("inner", 0), ("left", 0), ("left", 1), ("left", 100)]
)
def test_salted_join_distributes_matched_and_unmatched_hot_keys(
    spark, skewed, how, first_key
):
    lookup = spark.range(first_key, 100).selectExpr("id key", "-id found")
    joined = join_salted(skewed, lookup, "key", spread="id", how=how)
    assert collect_sorted_by_id(joined) == collect_sorted_by_id(
        skewed.join(lookup, "key", how)
    )
    assert largest_partition_fraction(joined) < 0.3


def test_number_of_hot_keys_is_bounded(spark, monkeypatch):
    monkeypatch.setattr(salting, "MAX_HOT_KEYS", 10)
    counts = spark.range(1001).selectExpr("id key", "if(id = 0, 1000000, 1000) size")
    assert [
        n_salts
        for _, n_salts in salting._find_hot_keys(counts, "key", col("size")).collect()
    ] == [5]


@pytest.mark.parametrize(
    "operator",
    [
        group_near_duplicates,
        remove_repeated_passages,
        lambda docs: group_similar_vectors(docs, id_column="doc_id", label_column=None),
        lambda docs: flag_contaminated(docs, benchmark(docs.sparkSession, 6)),
    ],
    ids=["near_duplicates", "repeated_passages", "similar_vectors", "decontamination"],
)
def test_duplicate_and_null_rows_do_not_skew_partitions(spark, operator):
    contaminated_text = " ".join(item.text for item in benchmark(spark, 6).collect())
    docs = documents(
        spark,
        [contaminated_text, *[random_text(1), None] * 1000],
        embedding=[[2.0], *[[1.0], None] * 1000],
    )
    result = operator(docs)
    assert largest_partition_fraction(result.checkpoint()) < 0.3
    assert result.count() == 2001


def test_single_block_benchmark_uses_one_scan_and_no_shuffle(spark):
    clean_docs = decontaminate(
        spark.range(3).selectExpr("string(id) text"), benchmark(spark, 1)
    )
    plan = clean_docs._jdf.queryExecution().executedPlan().toString()
    assert [
        plan.count(node) for node in ("Range", "ArrowEvalPython", "Exchange", "Join")
    ] == [1, 1, 0, 0]
