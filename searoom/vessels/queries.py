"""Predefined vessel queries over a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from searoom.operators.timeline import with_batch
from searoom.sources.workspace import new_run_folder
from searoom.study import Study
from searoom.vessels import identity, register


def twin_transponders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the MMSI pairs that send duplicate reports, which look like zero-distance collisions."""
    study = Study(spark, data_dir)
    return identity.twins(study.moving, study.settings.twins)


def shared_mmsi_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days on which several vessels share an MMSI, causing frequent position jumps in its track."""
    study = Study(spark, data_dir)
    return identity.find_shared_id_days(study.moving, study.settings.jumps)


def fill_vessel_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill in missing names on the positions of moving vessels, so that name-based penalties can apply."""
    study = Study(spark, data_dir)
    return identity.fill_names(study.moving, study.table("vessel_statics"))


def upsert_vessel_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the register from the static messages in three batches, newest first, and return its contents."""
    n_batches = 3
    messages = with_batch(
        Study(spark, data_dir).table("vessel_statics"), "reported_at", n_batches
    )
    table = register.register_table(spark, new_run_folder(spark, "register"))
    for batch in reversed(range(n_batches)):
        register.upsert_messages(messages.filter(col("batch") == batch), table)
    return register.read_register(table)
