"""Running code over texts in bounded chunks, and naming columns so that no input column gets in the way."""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    inline,
    lit,
    make_valid_utf8,
    sha2,
    struct,
    substring,
    unhex,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

import searoom
from searoom.llm.arrays import chunk_by_bytes

# Spark's own limit on an Arrow batch suits short rows. With texts it costs each task some hundred megabytes.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20

Chunks = Iterator[tuple[list, ...]]


def add_python_columns(
    rows: DataFrame,
    inputs: list[Column],
    function: Callable[[Chunks], Iterable],
    schema: str,
) -> DataFrame:
    """Add the columns of `schema`, computed in Python from `inputs`, of which the first is text or binary.

    `function` is called once per task with the task's chunks. A chunk has one list per input and about
    a megabyte of the first. For each chunk it yields a list with one tuple per row.
    A session that has not chosen a size for Arrow batches is given one that suits texts.
    """
    if rows.sparkSession.conf.get(_BATCH_SETTING, None) is None:
        rows.sparkSession.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    result = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(result)

    def chunks(batches: Iterator[pa.Array]) -> Chunks:
        for batch in batches:
            columns = batch.flatten()
            for part in chunk_by_bytes(columns[0]):
                yield tuple(values[part].to_pylist() for values in columns)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for tuples in function(chunks(batches)):
            yield pa.array(tuples, arrow_type)

    cloudpickle.register_pickle_by_value(searoom)
    run.__name__ = function.__name__
    packed = struct(
        *(value.alias(f"input_{place}") for place, value in enumerate(inputs))
    )
    # Unlike a projection of its fields, a generator is not evaluated again for a filter on one of them.
    added = inline(array(arrow_udf(run, result)(packed)))
    return rows.select(*columns_except(rows, result.names), added)


def column(name: str) -> Column:
    """The column of exactly this name, also if it has dots in it."""
    return col("`" + name.replace("`", "``") + "`")


def sanitize_text_column(name: str) -> Column:
    """A text column in which null reads as the empty text, and bytes that are not UTF-8 as replacement marks."""
    return coalesce(make_valid_utf8(column(name).cast("string")), lit(""))


def digest(value: Column) -> Column:
    """128 bits that stand for a text in joins and groups."""
    return unhex(substring(sha2(value, 256), 1, 32))


def columns_except(rows: DataFrame, replaced: Iterable[str]) -> list[Column]:
    """The columns whose names do not clash with the given ones. Like Spark, this ignores case."""
    taken = {name.lower() for name in replaced}
    return [column(name) for name in rows.columns if name.lower() not in taken]


def unique_column_name(rows: DataFrame, name: str) -> str:
    """A name for a working column, with which no column of the rows begins."""
    while any(taken.lower().startswith(name) for taken in rows.columns):
        name = f"_{name}"
    return name
