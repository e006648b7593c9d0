"""Skew handling: process hot keys separately so that all other keys can use the cheapest plan.

Hot keys are detected from counts over a random sample. The sample only decides which path a key's
rows take. Every row is processed on exactly one path, and both paths give the same result.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
    zeroifnull,
)

# Narrow rows (a few numbers and ids) take about 100 bytes each in a hash table.
MAX_BROADCAST_ROWS = 500_000
# Only the most frequent keys are treated as hot, which bounds the broadcast size. For each profiled
# limit, any other key then holds at most 1 / MAX_HOT_KEYS of all rows.
MAX_HOT_KEYS = 100_000
# Splitting a key into more shards than a large cluster has cores would only add replication.
MAX_SHARDS = 10_000
# A longer IN list in a pushed-down filter would skip little data and slow down planning.
MAX_NAMED_OWNERS = 1000
# This many narrow rows take about 50 MB in each sort that a task holds open.
ROWS_PER_TASK = 400_000

# Expected sample count for a key at the limit, enough to estimate its size to within a third.
_SAMPLED_ROWS_AT_LIMIT = 50


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether a narrow DataFrame (a few numbers and ids per row) is small enough to broadcast."""
    return df.count() <= MAX_BROADCAST_ROWS


def broadcast_or_merge(df: DataFrame) -> DataFrame:
    """Hint a broadcast join if the row count allows it, otherwise a sort-merge join, which can spill to disk."""
    return broadcast(df) if is_broadcastable(df) else df.hint("merge")


def estimate_task_count(spark: SparkSession, n_rows: int) -> int:
    """Return a task count that respects `ROWS_PER_TASK` and uses all cores unless the input is very small.

    AQE sizes partitions by compressed bytes, which makes them too large for a task that sorts several times.
    """
    min_tasks = n_rows / ROWS_PER_TASK
    return max(
        1,
        math.ceil(min_tasks),
        min(math.ceil(20 * min_tasks), spark.sparkContext.defaultParallelism),
    )


@dataclass(frozen=True)
class SkewLimit:
    """The maximum number of rows that one value of a numeric `key` should send to a task.

    `owner` optionally names a string column that the key is derived from, used to filter scans for hot rows.
    """

    key: Column
    max_rows: int
    owner: str | None = None


@dataclass(frozen=True)
class HotKeys:
    """The values of `key` that exceed a skew limit.

    `listed` holds each `hot_key` and the number of `shards` needed to bring it under the limit, with a
    broadcast hint. It is None if no value is hot. `could_be_hot` is a predicate that all hot rows satisfy.
    It is pushed down to the scan, so reading the hot rows skips most of a sorted table.
    """

    key: Column
    listed: DataFrame | None
    could_be_hot: Column

    def part(self, df: DataFrame) -> tuple[DataFrame, DataFrame | None]:
        """Split `df` into non-hot and hot rows. The second result is None if no key is hot."""
        if self.listed is None:
            return df, None
        is_hot = (self.key == col("hot_key")) & self.could_be_hot
        return df.join(self.listed, is_hot, "anti"), df.join(
            self.listed, is_hot, "semi"
        )

    def treat(
        self, df: DataFrame, transform: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Apply `transform` to the rows with a hot key and leave the others unchanged."""
        non_hot_df, hot_df = self.part(df)
        return (
            non_hot_df if hot_df is None else non_hot_df.unionByName(transform(hot_df))
        )


def profile_hot_keys(df: DataFrame, *limits: SkewLimit) -> list[HotKeys]:
    """Return the hot keys for each limit. Sampling needs a full scan, so all limits share one pass.

    If there are too many keys to collect together, each limit gets its own pass so that none displaces another's keys.
    """
    fraction = min(
        1.0, _SAMPLED_ROWS_AT_LIMIT / min(limit.max_rows for limit in limits)
    )
    key_structs = (
        struct(
            lit(index).alias("limit_no"),
            limit.key.alias("hot_key"),
            (col(limit.owner) if limit.owner else lit("")).alias("owner"),
        )
        for index, limit in enumerate(limits)
    )
    sample = df.sample(fraction, seed=0).select(inline(array(*key_structs)))
    sample_limit = lit([fraction * limit.max_rows for limit in limits])[col("limit_no")]
    n_shards = least(ceil(col("count") / sample_limit), lit(MAX_SHARDS))
    key_counts = sample.groupBy(sample.columns).count().withColumn("shards", n_shards)
    ranked = key_counts.filter("shards > 1").orderBy(desc("count"))
    # Collect each limit's keys to the driver, because recomputing the sample could return different ones.
    top_keys = ranked.take(MAX_HOT_KEYS)

    def get_limit_keys(index: int) -> list[Row]:
        if len(top_keys) == MAX_HOT_KEYS and len(limits) > 1:
            return ranked.filter(col("limit_no") == index).take(MAX_HOT_KEYS)
        return [row for row in top_keys if row.limit_no == index]

    return [
        _as_hot_keys(df.sparkSession, limit, get_limit_keys(index))
        for index, limit in enumerate(limits)
    ]


def _as_hot_keys(spark: SparkSession, limit: SkewLimit, found: list[Row]) -> HotKeys:
    if not found:
        return HotKeys(limit.key, None, lit(False))
    keys_df = spark.createDataFrame(
        pa.table({name: [row[name] for row in found] for name in ("hot_key", "shards")})
    )
    owners = list(dict.fromkeys(row.owner for row in found))
    can_push_down = limit.owner and len(owners) <= MAX_NAMED_OWNERS
    return HotKeys(
        limit.key,
        broadcast(keys_df),
        col(limit.owner).isin(owners) if can_push_down else lit(True),
    )


def find_hot_keys(df: DataFrame, limit: SkewLimit) -> HotKeys:
    """Return the hot keys for a single limit."""
    return profile_hot_keys(df, limit)[0]


def salt(
    left: DataFrame, right: DataFrame, key: str, hot_keys: DataFrame, shard: str
) -> tuple[DataFrame, DataFrame]:
    """Salt both sides of a join with an extra join key `shard`, which spreads the hot values of `key` across tasks.

    Each `left` row goes to one shard of its key and each `right` row is replicated to all of them, so each pair
    still matches once. The salt is a hash of the row, so it is deterministic across task retries.
    """

    def with_shard(df: DataFrame, shard_id: Column) -> DataFrame:
        joined = df.join(hot_keys, col(key) == col("hot_key"), "left")
        return joined.select(*df.columns, shard_id.alias(shard))

    n_shards = coalesce("shards", lit(1))
    return (
        with_shard(left, pmod(xxhash64(*left.columns), n_shards)),
        with_shard(right, explode(sequence(lit(0), n_shards - 1))),
    )


def salt_for_self_join(
    df: DataFrame, key: str, hot_keys: DataFrame, id_cols: Sequence[str]
) -> DataFrame:
    """Salt a self-join with an extra join key `tile`, which spreads the hot values of `key` across tasks.

    A key's rows are hashed into shards by `id_cols`, and each pair of shards shares one tile. No task
    receives a whole hot key, and both sides of the join stay identical, so they can reuse one shuffle.
    Each pair of rows matches exactly once where their `tile` is equal and their `corner` values sum to zero.
    """
    own_shard = col("own_shard")
    other_shard = col("other_shard")
    n_shards = coalesce("shards", lit(1))
    tile = least(own_shard, other_shard) * n_shards + greatest(own_shard, other_shard)
    return (
        df.join(hot_keys, col(key) == col("hot_key"), "left")
        .withColumn("own_shard", zeroifnull(pmod(xxhash64(*id_cols), "shards")))
        .withColumn("other_shard", explode(sequence(lit(0), n_shards - 1)))
        .select(
            *df.columns, tile.alias("tile"), (own_shard - other_shard).alias("corner")
        )
    )
