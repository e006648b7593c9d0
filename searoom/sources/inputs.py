"""Input tables, each stored as a `<name>.parquet` file or directory under one data directory."""

from pyspark.sql import DataFrame, SparkSession

from searoom.sources.tables import read_parquet

SCHEMAS = {
    "ais_positions": """mmsi string, ts timestamp, vessel_name string, latitude double, longitude double,
        sog double, cog double, received_at timestamp""",
    "ais_reports": """timestamp_raw string, mobile_type string, mmsi string, latitude string, longitude string,
        nav_status string, sog string, cog string, heading string, vessel_name string, ship_type string,
        destination string, source_file string""",
    "ais_csv_lines": "source_file string, line_no bigint, line_text string",
    "position_changes": """change_id bigint, delivered_at timestamp, change_kind string, mmsi string,
        ts timestamp, vessel_name string, latitude double, longitude double, sog double""",
    "vessel_statics": """mmsi string, reported_at timestamp, vessel_name string, ship_type string,
        length_m int, destination string""",
    "incidents": """incident_id bigint, event_ts timestamp, latitude double, longitude double, mmsi_1 string,
        vessel_name_1 string, mmsi_2 string, vessel_name_2 string, outcome string, narrative string""",
    "watch_areas": """area_id bigint, area_name string, area_kind string, center_latitude double,
        center_longitude double, radius_m double""",
}


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return read_parquet(spark, input_path(data_dir, table_name), SCHEMAS[table_name])


def input_path(data_dir: str, table_name: str) -> str:
    """Return the path of an input table under `data_dir`."""
    return f"{data_dir}/{table_name}.parquet"
