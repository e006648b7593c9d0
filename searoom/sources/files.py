"""File utilities for any Hadoop-compatible file system."""

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted names of a directory's direct children, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(entry.getPath().getName() for entry in fs.listStatus(hadoop_path))


def has_data(spark: SparkSession, path: str) -> bool:
    """Return whether `path` contains a non-empty file visible to Spark, stopping at the first match."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)

    def contains_data(directory) -> bool:
        visible = (
            e
            for e in fs.listStatus(directory)
            if not e.getPath().getName().startswith(("_", "."))
        )
        return any(
            (
                contains_data(entry.getPath())
                if entry.isDirectory()
                else entry.getLen() > 0
            )
            for entry in visible
        )

    return fs.exists(hadoop_path) and contains_data(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    """Write an empty file, creating parent directories as needed."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.create(hadoop_path).close()


def set_modification_time(spark: SparkSession, path: str, mtime_ms: int) -> None:
    """Set a file's modification time. Object stores ignore this, but update the time when a file is published."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.setTimes(hadoop_path, mtime_ms, -1)


def publish(spark: SparkSession, staged_path: str, target_path: str) -> None:
    """Move a staged file or directory to its final path in a single rename, overwriting any existing file."""
    fs, source = _resolve_hadoop_path(spark, staged_path)
    hadoop = spark._jvm.org.apache.hadoop.fs
    if fs.getUri().getScheme() == "file":
        # Use the raw file system to avoid publishing Hadoop's checksum file too.
        if not fs.getRawFileSystem().rename(source, hadoop.Path(target_path)):
            raise OSError(f"Could not move {staged_path} to {target_path}")
        return
    rename_enum = getattr(hadoop, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename_enum, 1)
    options[0] = rename_enum.OVERWRITE
    hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf()).rename(
        source, hadoop.Path(target_path), options
    )


@contextmanager
def staging_folder(
    spark: SparkSession, parent: str, keep_on_error: bool = False
) -> Iterator[str]:
    """Create a hidden staging directory under `parent` and delete only that directory on exit."""
    staging_dir = posixpath.join(parent, f"_staging-{uuid.uuid4().hex}")
    fs, hadoop_path = _resolve_hadoop_path(spark, staging_dir)
    fs.mkdirs(hadoop_path)
    skip_cleanup = keep_on_error
    try:
        yield staging_dir
        skip_cleanup = False
    finally:
        if not skip_cleanup:
            fs.delete(hadoop_path, True)


def read_text(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a small control file, or None if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file atomically, so readers never see a partial write."""
    with staging_folder(spark, posixpath.dirname(path)) as staging_dir:
        fs, hadoop_path = _resolve_hadoop_path(spark, f"{staging_dir}/text")
        with closing(fs.create(hadoop_path)) as stream:
            stream.write(text.encode())
        publish(spark, f"{staging_dir}/text", path)
