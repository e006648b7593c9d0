"""Top-k selection and row numbering without sorting a large group in a single task.

An `order` lists columns or expressions, all ascending, so the smallest ranks first. It should break all ties.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    lit,
    monotonically_increasing_id,
    posexplode,
    row_number,
    sort_array,
    spark_partition_id,
    struct,
)

from searoom.functions.columns import ColumnOrName
from searoom.sources.workspace import materialize

Order = Sequence[ColumnOrName]

# monotonically_increasing_id stores the row number in this many low bits, with the partition ID above them.
_ROW_NUMBER_BITS = 33


def best_per_group(rows: DataFrame, keys: Sequence[str], order: Order) -> DataFrame:
    """Return the first row of each group by `order`. Partial aggregation reduces each group before the shuffle.

    Spark uses a sort-based aggregate for this, which is fastest when the first key has high cardinality.
    """
    key_and_order_columns = {*keys, *(term for term in order if isinstance(term, str))}
    min_row = F.min(
        struct(
            *order,
            *(name for name in rows.columns if name not in key_and_order_columns),
        )
    )
    groups = rows.groupBy(*keys).agg(min_row.alias("best"))
    return groups.select(
        *(name if name in keys else f"best.{name}" for name in rows.columns)
    )


def top_per_group(
    rows: DataFrame, keys: Sequence[str], order: Order, k: int, rank: str
) -> DataFrame:
    """Return the top `k` rows per group, ranked from 1. For small `k`, Spark also limits before the shuffle."""
    window = Window.partitionBy(*keys).orderBy(*order)
    return rows.withColumn(rank, row_number().over(window)).filter(col(rank) <= k)


def top_k(rows: DataFrame, order: Order, k: int, rank: str) -> DataFrame:
    """Return the top `k` rows, ranked from 1, for a small, report-sized `k`. Each task emits only its local top `k`."""
    top_rows = rows.withColumn("sort_key", struct(*order)).orderBy("sort_key").limit(k)
    collected = top_rows.agg(
        sort_array(collect_list(struct("sort_key", *rows.columns))).alias("listed")
    )
    return (
        collected.select(posexplode("listed"))
        .select((col("pos") + 1).alias(rank), "col.*")
        .drop("sort_key")
    )


def with_global_row_number(rows: DataFrame, order: Order, rank: str) -> DataFrame:
    """Number rows from 1 at any scale: range-partition and sort, then offset by the preceding partitions' sizes.

    The partitions are materialized because recomputing them could produce different range boundaries.
    """
    ranges = materialize(
        rows.orderBy(*order).withColumns(
            {"range": spark_partition_id(), "row_id": monotonically_increasing_id()}
        )
    )
    local_index = col("row_id").bitwiseAND(2**_ROW_NUMBER_BITS - 1)
    return ranges.select(
        (_before_range(ranges, count("*")) + local_index + 1).alias(rank), *rows.columns
    )


def with_running_total(
    rows: DataFrame, order: Order, value_column: str, total_column: str
) -> DataFrame:
    """Add a global cumulative sum of the integer `value_column`, partitioned as in `with_global_row_number`."""
    ranges = materialize(rows.orderBy(*order).withColumn("range", spark_partition_id()))
    local_total = F.sum(value_column).over(Window.partitionBy("range").orderBy(*order))
    return ranges.select(
        (_before_range(ranges, F.sum(value_column)) + local_total).alias(total_column),
        *rows.columns,
    )


def _before_range(ranges: DataFrame, size: Column) -> Column:
    sizes = dict(ranges.groupBy("range").agg(size).collect())
    offsets = accumulate(
        (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=0
    )
    return lit(list(offsets)).cast("array<bigint>")[col("range")]
