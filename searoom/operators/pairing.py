"""Reshape vessel-pair rows into one row per vessel."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, expr, inline, lit, struct


def explode_by_vessel(pairs: DataFrame) -> DataFrame:
    """Explode each pair into one row per vessel in a single pass, adding `side`, `mmsi` and `partner`."""
    vessel_structs = [
        struct(
            lit(side).alias("side"),
            col(f"mmsi_{side}").alias("mmsi"),
            col(f"mmsi_{other}").alias("partner"),
        )
        for side, other in ((1, 2), (2, 1))
    ]
    return pairs.select("*", inline(array(*vessel_structs)))


def value_for_side(side: int, column_name: str) -> Column:
    """Return an aggregate that selects a column's value for one `side` of the `explode_by_vessel` output."""
    return expr(f"max({column_name}) FILTER (WHERE side = {side})")
