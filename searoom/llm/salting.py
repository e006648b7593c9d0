"""Salted joins for skewed keys: a hot key's rows are split across salts and its lookup row is replicated to each.

Salts are hashes of row values, so partitioning is deterministic across task retries.
Counts only determine the number of salts per key. The result equals the unsalted join even if they are inaccurate.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
    zeroifnull,
)

from searoom.llm.frames import unique_column_name
from searoom.sources.workspace import materialize

# Target number of rows per salt.
SALT_ROWS = 1000
# Hot keys are broadcast, so large tables use more rows per salt to keep their number below this limit.
MAX_HOT_KEYS = 100_000
# Sampled rows per salt needed to estimate a key's count.
_SEEN_PER_SALT = 20


def join_totals(
    df: DataFrame, totals: DataFrame, key: str, count_column: str, spread: Column | str
) -> DataFrame:
    """Inner-join per-key `totals` to `df`. Unlike a window function, this splits hot keys across tasks.

    `totals` has one row per `key`, with its approximate row count in `count_column`. `spread` should vary within a key.
    """
    totals = materialize(totals)
    return _join_with_hot_keys(
        df, totals, key, _find_hot_keys(totals, key, col(count_column)), spread, "inner"
    )


def join_salted(
    df: DataFrame, lookup: DataFrame, key: str, spread: Column | str, how: str = "inner"
) -> DataFrame:
    """Inner- or left-join a lookup table with one row per `key`. Finding hot keys takes an extra scan of `df`."""
    fraction = min(1.0, _SEEN_PER_SALT / SALT_ROWS)
    n_rows = col("count") / fraction
    counts = materialize(
        df.sample(fraction, seed=0).groupBy(key).count().filter(n_rows > SALT_ROWS)
    )
    return _join_with_hot_keys(
        df, lookup, key, _find_hot_keys(counts, key, n_rows), spread, how
    )


def _find_hot_keys(counts: DataFrame, key: str, n_rows: Column) -> DataFrame | None:
    """Return the hash and salt count of each key that needs multiple salts, or None if there are no such keys."""
    total_rows, max_rows = counts.agg(
        zeroifnull(F.sum(n_rows)), zeroifnull(F.max(n_rows))
    ).first()
    rows_per_salt = max(SALT_ROWS, total_rows / MAX_HOT_KEYS)
    if max_rows <= rows_per_salt:
        return None
    return (
        counts.filter(n_rows > rows_per_salt)
        .groupBy(xxhash64(key))
        .agg(ceil(F.max(n_rows) / rows_per_salt))
    )


def _join_with_hot_keys(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    hot_keys: DataFrame | None,
    spread: Column | str,
    how: str,
) -> DataFrame:
    if hot_keys is None:
        return df.join(lookup.hint("merge"), key, how)
    salt = unique_column_name(df, "salt")
    temp_cols = hash_col, n_salts_col = f"{salt}_hash", f"{salt}_count"
    hot_keys = broadcast(hot_keys.toDF(*temp_cols))

    def add_salt(side: DataFrame, value: Column) -> DataFrame:
        return (
            side.join(hot_keys, xxhash64(key) == col(hash_col), "left")
            .withColumn(salt, value)
            .drop(*temp_cols)
        )

    n_salts = coalesce(n_salts_col, lit(1))
    salted = add_salt(df, pmod(xxhash64(spread), n_salts))
    replicated = add_salt(lookup, explode(sequence(lit(0), n_salts - 1)))
    return salted.join(replicated.hint("merge"), [key, salt], how).drop(salt)
