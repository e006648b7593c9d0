"""Find a region's traffic patterns by clustering hourly vessel passages."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, lit, max_by, min_by

from searoom.functions.clock import HOUR, slot_start
from searoom.ingest.reports import in_region
from searoom.learning.classifier import SEED
from searoom.settings import DEFAULTS, Region
from searoom.sources.workspace import materialize

COORDINATE_COLUMNS = ["start_x_km", "start_y_km", "end_x_km", "end_y_km"]


def extract_hourly_passages(
    tracks: DataFrame, region: Region = DEFAULTS.region
) -> DataFrame:
    """Return each vessel's first and last position per hour in the region, in km east and north of its centre."""
    km_per_degree_east, km_per_degree_north = region.km_per_degree()
    x = (col("longitude") - region.longitude) * km_per_degree_east
    y = (col("latitude") - region.latitude) * km_per_degree_north
    endpoint_coords = (
        agg_fn(axis, "ts") for agg_fn in (min_by, max_by) for axis in (x, y)
    )
    return (
        tracks.filter(in_region(region))
        .groupBy("mmsi", slot_start("ts", HOUR).alias("hour_start"))
        .agg(
            count("*").alias("n_points"),
            *(
                coord.alias(name)
                for name, coord in zip(COORDINATE_COLUMNS, endpoint_coords, strict=True)
            )
        )
        .filter(col("n_points") >= 2)
        .drop("n_points")
    )


def cluster_passages(
    passages: DataFrame, n_clusters: int = 12, n_runs: int = 3
) -> DataFrame:
    """Assign each passage a `pattern_id` using the lowest-cost model from several k-means runs."""
    vectors = materialize(
        passages.withColumn("features", array_to_vector(array(*COORDINATE_COLUMNS)))
    )
    if vectors.isEmpty():
        return vectors.drop("features").withColumn("pattern_id", lit(0))
    k_means = KMeans(k=n_clusters, maxIter=40, tol=0.05, predictionCol="pattern_id")
    models = (k_means.setSeed(SEED + run).fit(vectors) for run in range(n_runs))
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(vectors)
        .drop("features")
    )
