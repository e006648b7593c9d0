"""Scratch storage that is shared by all executors and survives executor loss."""

import atexit
import shutil
import tempfile
import uuid
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may do without the setting."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or sc.getCheckpointDir()
        or _local_folder(sc.master)
    )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def _local_folder(master: str) -> str:
    if master.split("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors of {master} share"
        )
    temp_dir = tempfile.mkdtemp(prefix="searoom-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return Path(temp_dir).as_uri()


def new_run_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory for a single run's tables."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to the shared directory, so plans that reuse it do not recompute it."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_with_ids(df: DataFrame) -> DataFrame:
    """Materialize `df` with a surrogate key, `row_id`, which is much cheaper to group and join on than string keys."""
    return materialize(df.withColumn("row_id", monotonically_increasing_id()))
