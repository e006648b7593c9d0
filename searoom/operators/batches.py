"""Running NumPy code over Arrow batches, for the few steps that no built-in function expresses."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

import searoom

Batches = Iterator[pa.RecordBatch]


def map_batches(
    rows: DataFrame, function: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """`mapInArrow`, with the function's code sent along so that executors need not have this package."""
    cloudpickle.register_pickle_by_value(searoom)
    return rows.mapInArrow(function, schema)


def drop_nearby_duplicates(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the first row of each key in every Arrow batch. Needs neither a shuffle nor state."""

    def first_of_each(batches: Batches) -> Batches:
        for batch in batches:
            numbered = pa.table(batch.select(keys)).append_column(
                "row", [np.arange(len(batch))]
            )
            firsts = numbered.group_by(keys, use_threads=False).aggregate(
                [("row", "min")]
            )
            yield batch.take(firsts["row_min"].to_numpy())

    return map_batches(rows, first_of_each, rows.schema)
