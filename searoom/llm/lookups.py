"""Lookup joins that avoid shuffling the corpus text when the lookup table is small enough to broadcast."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, struct

from searoom.llm.frames import columns_except, unique_column_name
from searoom.llm.salting import join_salted
from searoom.sources.workspace import materialize

MAX_BROADCAST_BYTES = 64 << 20
# Estimated size of a row with a few key and numeric columns in a broadcast hash table.
_ROW_BYTES = 80


def fits_broadcast(n_bytes: int) -> bool:
    """Return whether `n_bytes` is within the broadcast size limit."""
    return n_bytes <= MAX_BROADCAST_BYTES


def materialize_lookup_table(
    df: DataFrame, payload_bytes: Column | int = 0
) -> DataFrame:
    """Materialize a lookup table for a join without key skew, broadcasting it if it fits `MAX_BROADCAST_BYTES`.

    Larger tables use a sort-merge join. `payload_bytes` is the per-row size of the array and string columns.
    """
    df = materialize(df)
    return broadcast(df) if _is_broadcastable(df, payload_bytes) else df.hint("merge")


def left_join_lookup(
    df: DataFrame,
    key: Column,
    lookup_df: DataFrame,
    payload_bytes: Column | int = 0,
    spread: Column | None = None,
) -> DataFrame:
    """Left join the non-key columns of `lookup_df`, which must have one row per `key`. Unmatched rows get nulls.

    The lookup table is materialized and sized as in `materialize_lookup_table`. If keys can be skewed, as with
    duplicate texts, pass a `spread` column that distinguishes rows sharing a key. It salts the shuffle join.
    """
    lookup_df = materialize(lookup_df)
    value_columns = [name for name in lookup_df.columns if name != "key"]
    struct_column = unique_column_name(df, "finding")
    join_key = f"{struct_column}_key"
    nested_lookup_df = lookup_df.select(
        col("key").alias(join_key), struct(*value_columns).alias(struct_column)
    )
    # Project the key first so it is computed once and text used only to derive it is not shuffled.
    keyed_df = df.withColumn(join_key, key)
    if _is_broadcastable(lookup_df, payload_bytes):
        joined_df = keyed_df.join(broadcast(nested_lookup_df), join_key, "left")
    elif spread is None:
        joined_df = keyed_df.join(nested_lookup_df.hint("merge"), join_key, "left")
    else:
        joined_df = join_salted(keyed_df, nested_lookup_df, join_key, spread, "left")
    return joined_df.select(*columns_except(df, value_columns), f"{struct_column}.*")


def _is_broadcastable(df: DataFrame, payload_bytes: Column | int) -> bool:
    return fits_broadcast(
        df.agg(F.sum(lit(_ROW_BYTES) + payload_bytes)).first()[0] or 0
    )
