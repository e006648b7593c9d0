"""A persistent register of each vessel's latest reported static attributes.

Each attribute is stored with its report timestamp. This makes merges order-independent
and idempotent, so late-arriving and replayed batches are safe.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, unix_micros, when

from searoom.functions.text import is_valid_name
from searoom.sources.tables import VesselTable

PARTICULARS = ("vessel_name", "ship_type", "length_m")
# Reported ship types that approach other vessels as part of normal operations.
SERVICE_TYPES = ("Pilot", "SAR", "Tug", "Law enforcement")

_ENTRY_SCHEMA = """mmsi string, first_reported_at timestamp, last_reported_at timestamp,
    vessel_name string, vessel_name_at timestamp, ship_type string, ship_type_at timestamp,
    length_m int, length_m_at timestamp"""


def register_table(spark: SparkSession, path: str) -> VesselTable:
    """Return the register table at `path`. The table is created on the first upsert."""
    return VesselTable(spark, path, _ENTRY_SCHEMA, _merge)


def upsert_messages(messages: DataFrame, table: VesselTable) -> None:
    """Upsert a batch of static messages into the register table."""
    table.upsert(entries(messages))


def read_register(table: VesselTable) -> DataFrame:
    """Read each vessel's static attributes and its first and last report timestamps."""
    return table.read().select(
        "mmsi", *PARTICULARS, "first_reported_at", "last_reported_at"
    )


def entries(messages: DataFrame) -> DataFrame:
    """Build one entry per vessel with the latest valid value of each attribute. Ties go to the smallest value."""
    is_valid = {
        "vessel_name": is_valid_name("vessel_name"),
        "ship_type": ~col("ship_type").isin("", "Undefined"),
        "length_m": col("length_m") > 0,
    }
    reported_at = col("reported_at")
    ts_columns = {
        f"{name}_at": when(is_valid[name], reported_at) for name in PARTICULARS
    }
    valid_messages = messages.dropna(subset=["mmsi", "reported_at"])
    return _merge(
        valid_messages.withColumns(
            {
                "first_reported_at": reported_at,
                "last_reported_at": reported_at,
                **ts_columns,
            }
        )
    )


def is_service_craft() -> Column:
    """Return whether `ship_type` is in `SERVICE_TYPES`, or null if the type is unknown."""
    return col("ship_type").isin(*SERVICE_TYPES)


def _merge(rows: DataFrame) -> DataFrame:
    """Merge entries into one row per vessel, keeping the latest value of each attribute."""
    latest_aggs = []
    for name in PARTICULARS:
        reported_at = col(f"{name}_at")
        sort_key = when(
            reported_at.isNotNull(), struct(-unix_micros(reported_at), name)
        )
        latest_aggs += [
            F.min(sort_key)[name].alias(name),
            F.max(reported_at).alias(f"{name}_at"),
        ]
    return rows.groupBy("mmsi").agg(
        F.min("first_reported_at").alias("first_reported_at"),
        F.max("last_reported_at").alias("last_reported_at"),
        *latest_aggs,
    )
