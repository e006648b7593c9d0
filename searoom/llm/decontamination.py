"""Detect benchmark test items in training documents, using fuzzy matching to catch lightly edited copies.

Items are sent to tasks in blocks. The first block is searched map-side, so a single-block benchmark needs
one scan and no shuffle. Each additional block needs its own scan, and its matches are joined back in.
"""

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    explode,
    length,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)

from searoom.llm.edit_search import EditDistanceIndex
from searoom.llm.frames import (
    Chunks,
    add_python_columns,
    columns_except,
    digest,
    sanitize_text_column,
    unique_column_name,
)
from searoom.llm.lookups import left_join_lookup
from searoom.sources.workspace import materialize

# Approximate total number of characters per block of items.
BLOCK_CHARS = 2_000_000

_LEAKS = "array<struct<distance: bigint, item_id: bigint>>"


def flag_contaminated(
    docs: DataFrame,
    items: DataFrame,
    error_rate: float = 0.1,
    min_item_chars: int = 16,
    text_column: str = "text",
) -> DataFrame:
    """Add `contaminated` and `leaks`, the (`distance`, `item_id`) of each matching item, sorted by distance.

    `items` has an integer `item_id` and `text`. An item matches if its character edit distance to any substring
    of the document is at most `error_rate` times the item's length. Both sides are lowercased and have their
    whitespace collapsed. Items that are null or shorter than `min_item_chars` after normalization are ignored,
    as they would match anywhere. Duplicate items are listed once, and ties in distance are broken by id.
    Null and empty documents have no matches.
    Preserves all rows, including duplicates, and replaces same-named columns. Empty input gives empty output.
    """
    leaks_column = unique_column_name(docs, "found")
    output_columns = {
        "contaminated": size(leaks_column) > 0,
        "leaks": sort_array(leaks_column),
    }
    return (
        _add_leaks_column(
            docs, leaks_column, items, error_rate, min_item_chars, text_column
        )
        .withColumns(output_columns)
        .drop(leaks_column)
    )


def decontaminate(
    docs: DataFrame,
    items: DataFrame,
    error_rate: float = 0.1,
    min_item_chars: int = 16,
    text_column: str = "text",
) -> DataFrame:
    """Drop the rows that `flag_contaminated` would flag, leaving the others unchanged."""
    leaks_column = unique_column_name(docs, "leaking")
    return (
        _add_leaks_column(
            docs, leaks_column, items, error_rate, min_item_chars, text_column
        )
        .filter(size(leaks_column) == 0)
        .drop(leaks_column)
    )


def normalize(text: str) -> str:
    """Lowercase a text and collapse its whitespace for matching."""
    return " ".join(text.lower().split())


def _add_leaks_column(
    docs: DataFrame,
    name: str,
    items: DataFrame,
    error_rate: float,
    min_chars: int,
    text_column: str,
) -> DataFrame:
    """Add each text's leaks, unsorted, as the column `name`."""
    if not 0 <= error_rate < 1:
        raise ValueError("The error rate must be at least 0 and below 1")
    text = sanitize_text_column(text_column)
    empty_leaks = array().cast(_LEAKS)
    blocks = filter(None, _blocks(items, min_chars))
    if (first_block := next(blocks, None)) is None:
        return docs.withColumn(name, empty_leaks)
    block_results = (
        _search_item_block(
            docs.withColumn(name, empty_leaks), name, text, block, error_rate
        )
        for block in blocks
    )
    extra_leaks = [
        materialize(result.select(digest(text).alias("key"), explode(name)))
        for result in block_results
    ]
    if not extra_leaks:
        return _search_item_block(
            docs.withColumn(name, empty_leaks), name, text, first_block, error_rate
        )
    leaks_by_key = (
        reduce(DataFrame.union, extra_leaks)
        .groupBy("key")
        .agg(collect_set("col").alias(name))
    )
    other_columns = struct(*columns_except(docs, [text_column])).cast("string")
    return _search_item_block(
        left_join_lookup(
            docs, digest(text), leaks_by_key, 32 * size(name), other_columns
        ),
        name,
        text,
        first_block,
        error_rate,
    )


def _blocks(items: DataFrame, min_chars: int) -> Iterator[list[tuple]]:
    """Yield blocks of (id, normalized text) pairs, skipping items that are empty or shorter than `min_chars`."""
    items = items.select(
        col("item_id").cast("bigint"), sanitize_text_column("text").alias("text")
    ).distinct()
    n_blocks = (items.agg(F.sum(length("text"))).first()[0] or 0) // BLOCK_CHARS + 1
    for block_idx in range(n_blocks):
        block = items.filter(
            pmod(xxhash64("item_id", "text"), lit(n_blocks)) == block_idx
        ).collect()
        yield [
            (item_id, normalized)
            for item_id, raw in block
            if len(normalized := normalize(raw)) >= max(min_chars, 1)
        ]


def _search_item_block(
    docs: DataFrame, name: str, text: Column, items: list[tuple], error_rate: float
) -> DataFrame:
    """Search for one block of items and merge the matches into the leaks column `name`."""

    def merge_leaks(
        existing_leaks: list[dict] | None, distances: dict[int, int]
    ) -> tuple:
        min_distances = {}
        existing_pairs = (
            (leak["item_id"], leak["distance"]) for leak in existing_leaks or ()
        )
        for item_id, distance in (
            *existing_pairs,
            *((items[item_idx][0], edits) for item_idx, edits in distances.items()),
        ):
            min_distances[item_id] = min(distance, min_distances.get(item_id, distance))
        return ([(distance, item_id) for item_id, distance in min_distances.items()],)

    def search_items(chunks: Chunks) -> Iterator[list]:
        index = EditDistanceIndex([item for _, item in items], error_rate)
        for texts, existing_leaks in chunks:
            yield list(
                map(
                    merge_leaks, existing_leaks, index.find(list(map(normalize, texts)))
                )
            )

    return add_python_columns(docs, [text, col(name)], search_items, f"{name} {_LEAKS}")
