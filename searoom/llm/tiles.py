"""Split each bucket's pairwise comparisons into bounded tiles, so no single task processes an entire hot bucket."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_union,
    ceil,
    col,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from searoom.llm.arrays import find_key_runs
from searoom.operators.batches import Batches, map_batches

# Average number of rows on each side of a tile.
TILE_ROWS = 512


def assign_tiles(members: DataFrame) -> DataFrame:
    """Replicate rows into tiles so that each left-right pair in a bucket appears in exactly one tile.

    `members` has `bucket`, `node`, the flags `is_left` and `is_right` (both may be set), and the bucket sizes
    `n_left` and `n_right`. The result has `tile`, the per-tile flags `on_left` and `on_right`, and the other columns.
    """
    grid_rows, grid_cols = (
        ceil(col(count) / TILE_ROWS) for count in ("n_left", "n_right")
    )
    row_block, col_block = (
        pmod(xxhash64("node"), n_blocks) for n_blocks in (grid_rows, grid_cols)
    )
    cells = {
        "is_left": sequence(row_block * grid_cols, (row_block + 1) * grid_cols - 1),
        "is_right": transform(
            sequence(lit(0), grid_rows - 1), lambda block: block * grid_cols + col_block
        ),
    }
    target_cells = array_union(
        *(when(col(side), ids).otherwise(array()) for side, ids in cells.items())
    )
    tiled = members.withColumn("cell", explode(target_cells)).withColumns(
        {
            "tile": struct("bucket", "cell"),
            "on_left": col("is_left") & (floor(col("cell") / grid_cols) == row_block),
            "on_right": col("is_right") & (col("cell") % grid_cols == col_block),
        }
    )
    return tiled.drop("bucket", "cell", "n_left", "n_right")


def map_tiles(
    df: DataFrame,
    function: Callable[[pa.RecordBatch, list[slice]], Batches],
    schema: str,
) -> DataFrame:
    """Repartition by `tile` and call `function` with each batch of complete tiles and their row ranges."""

    def process_partition(batches: Batches) -> Batches:
        for batch in _rebatch_by_tile(batches):
            yield from function(batch, _tile_ranges(batch))

    sorted_df = df.repartition("tile").sortWithinPartitions("tile.bucket", "tile.cell")
    return map_batches(sorted_df, process_partition, schema)


def matrix(lists: pa.ListArray) -> np.ndarray:
    """Convert equal-length lists to a matrix with one row per list."""
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def _rebatch_by_tile(batches: Batches) -> Iterator[pa.RecordBatch]:
    pending = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        last_tile = _tile_ranges(batch)[-1]
        pending = [batch[last_tile]]
        if last_tile.start:
            yield batch[: last_tile.start]
    yield from pending


def _tile_ranges(batch: pa.RecordBatch) -> list[slice]:
    return find_key_runs(*(field.to_numpy() for field in batch["tile"].flatten()))
