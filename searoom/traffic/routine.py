"""Classification of routine encounters using the wider traffic context.

The score only considers the minutes around an encounter and identifies service craft by keywords in
their names. Location, pair history and declared vessel types explain many more encounters.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, lit

from searoom.encounters.candidates import CANDIDATE_KEY
from searoom.encounters.company import find_companion_vessels
from searoom.functions.geo import map_cell
from searoom.sources.workspace import materialize
from searoom.traffic.maps import FINE_DEGREES, MAP_CELL, find_mooring_cells
from searoom.vessels.register import entries, is_service_craft

ROUTINE_REASONS = ["in_mooring_zone", "are_companions", "has_service_craft"]


def flag_routine_encounters(
    assessed: DataFrame, stationary: DataFrame, statics: DataFrame
) -> DataFrame:
    """Return scored candidates with a flag for each of `ROUTINE_REASONS`, and `is_routine` set if any applies.

    `assessed` contains all candidates, with a null `score` for those that failed validation.
    """
    cell_columns = map_cell(FINE_DEGREES, "collision_latitude", "collision_longitude")
    candidates = materialize(assessed.select(*CANDIDATE_KEY, "score", *cell_columns))
    service_craft = materialize(
        entries(statics).filter(is_service_craft()).select("mmsi")
    )
    # Materialize first: busy harbours skew the join, and AQE cannot split it if one side is an unmaterialized aggregate.
    lookups = {
        "in_mooring_zone": materialize(find_mooring_cells(stationary).select(MAP_CELL)),
        "are_companions": materialize(find_companion_vessels(candidates)),
        "is_service_1": service_craft.toDF("mmsi_1"),
        "is_service_2": service_craft.toDF("mmsi_2"),
    }
    flagged = candidates.dropna(subset="score")
    for flag, lookup_df in lookups.items():
        flagged = flagged.join(
            lookup_df.withColumn(flag, lit(True)), lookup_df.columns, "left"
        )
    return (
        flagged.fillna(False, list(lookups))
        .withColumn("has_service_craft", col("is_service_1") | col("is_service_2"))
        .select(
            *CANDIDATE_KEY,
            "score",
            *ROUTINE_REASONS,
            greatest(*ROUTINE_REASONS).alias("is_routine")
        )
    )
