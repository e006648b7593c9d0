"""Bounded, deterministic stratified sampling for models that are fitted in a single process."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, create_map, lit, pmod, xxhash64

_HASH_BUCKETS = 1 << 40


def sample_by_label(
    df: DataFrame, cost: Column, budgets: dict, totals: dict
) -> list[tuple]:
    """Sample distinct (`label`, `example`) pairs by content hash, keeping each label's total cost within its budget.

    `totals` maps each label to the cost of all its rows. It is used to downsample to a few times the budget
    before any shuffle, so the input of the task that sorts a label does not grow with the table.
    """
    if not totals:
        return []
    rates = {
        label: min(1.0, 3 * budgets[label] / max(total, 1))
        for label, total in totals.items()
    }
    bucket = pmod(xxhash64("example"), lit(_HASH_BUCKETS))
    sample = df.filter(
        (bucket < _lookup_by_label(rates) * _HASH_BUCKETS)
        & (cost <= _lookup_by_label(budgets))
    ).distinct()
    window = (
        Window.partitionBy("label")
        .orderBy(bucket, "example")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    capped = sample.withColumn("spent", F.sum(cost).over(window)).filter(
        col("spent") <= _lookup_by_label(budgets)
    )
    return [
        (label, example)
        for label, _, example in sorted(
            capped.select("label", "spent", "example").collect()
        )
    ]


def _lookup_by_label(values: dict) -> Column:
    return create_map(*(lit(item) for entry in values.items() for item in entry))[
        col("label")
    ]
