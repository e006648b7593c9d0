"""Exact substring deduplication: remove every passage that occurs more than once in a corpus (Lee et al., 2022).

A single suffix array would be many times the size of the corpus. Equal strings have equal anchors (see
`segments`), so the array can be partitioned by anchor and each partition built independently:

1. Count the anchors. A segment with a unique anchor contains no duplicates, so its bytes are never shuffled.
2. Shuffle the remaining segments into tiles by anchor and sort their suffixes with bucket-pointer refinement.
3. Salt anchors with too many segments for one tile across several. Each of these tiles finds its local
   duplicates, then emits one digest per distinct window for comparison with the other tiles.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    first,
    inline,
    length,
    pmod,
    posexplode,
    size,
    struct,
    when,
    xxhash64,
)

from searoom.llm.arrays import chunk_by_bytes, concat_ranges, find_key_runs
from searoom.llm.bucket_pointers import Q, group_equal_substrings
from searoom.llm.frames import (
    Chunks,
    add_python_columns,
    column,
    digest,
    sanitize_text_column,
    unique_column_name,
)
from searoom.llm.lookups import left_join_lookup, materialize_lookup_table
from searoom.llm.salting import join_totals
from searoom.llm.segments import segment_text
from searoom.llm.tiles import map_tiles
from searoom.operators.batches import Batches, map_batches
from searoom.sources.workspace import materialize, materialize_with_ids

# Upper bound on the average segment bytes per tile. Sorting needs about 50 times this much memory.
TILE_BYTES = 2 << 20
# Small tiles are sorted together up to about this size, at which the arrays still fit in the CPU cache.
_SORT_BYTES = 128 << 10
# Columns a salted tile emits per distinct window: the location of one occurrence and both halves of a 128-bit digest.
_OPEN_WINDOWS = ("open_node", "open_span", "high", "low")


def remove_repeated_passages(
    docs: DataFrame,
    min_bytes: int = 200,
    text_column: str = "text",
    id_column: str = "doc_id",
) -> DataFrame:
    """Add `removed_spans` (UTF-8 byte offsets `start`, `end`) and the remaining `kept_bytes` of each text.

    A byte is removed if it lies in a substring of `min_bytes` that also occurs at another position, in any row
    including its own, overlapping or not. All occurrences are removed. Spans are maximal and sorted, and may
    split a multi-byte character. Duplicate rows count as repeats and lose all their text. Texts may be of any
    length; null is treated as empty, and texts shorter than `min_bytes` are unchanged. IDs may be null.
    Input columns are preserved unless an output column has the same name. Empty input gives empty output.
    """
    if min_bytes < Q:
        raise ValueError(f"A passage has at least {Q} bytes")
    raw = sanitize_text_column(text_column).cast("binary")
    texts = docs.filter(length(raw) >= min_bytes)
    texts = texts.select(
        digest(raw).alias("key"), column(id_column).alias("id"), raw.alias("text")
    )
    nodes = _build_anchored_nodes(texts, min_bytes)
    segments = _extract_segments(
        texts, _find_candidate_segments(nodes, min_bytes), min_bytes
    )

    def find_repeats(batch: pa.RecordBatch, tiles: list[slice]) -> Batches:
        return _find_repeats_in_tiles(batch, tiles, min_bytes)

    repeats_schema = ", ".join(
        f"{name} array<bigint>" for name in ("node", "span", *_OPEN_WINDOWS)
    )
    repeats = materialize(map_tiles(segments, find_repeats, repeats_schema))
    spans = repeats.select(inline(arrays_zip("node", "span"))).union(
        _find_repeats_across_tiles(repeats)
    )
    by_text = (
        spans.groupBy("node")
        .agg(collect_list("span").alias("spans"))
        .join(nodes.select("node", "key"), "node")
    )

    def remove_chunk_spans(chunks: Chunks) -> Iterator[list]:
        for raw_texts, packed in chunks:
            yield list(map(_remove_spans, raw_texts, packed))

    spans_col = unique_column_name(docs, "spans")
    by_text = by_text.select("key", col("spans").alias(spans_col))
    joined = left_join_lookup(
        docs, digest(raw), by_text, 8 * size(spans_col), spread=column(id_column)
    )
    schema = (
        "removed_spans array<struct<start: bigint, end: bigint>>, kept_bytes binary"
    )
    return add_python_columns(
        joined, [raw, col(spans_col)], remove_chunk_spans, schema
    ).drop(spans_col)


def _build_anchored_nodes(texts: DataFrame, window: int) -> DataFrame:
    """Build one `node` per distinct text, with segment `anchors` and `sizes` (negated where the anchor recurs)."""

    def find_anchors(chunks: Chunks) -> Iterator[list]:
        for (raw_texts,) in chunks:
            segmented = (segment_text(raw, window) for raw in raw_texts)
            yield [
                (
                    s.anchors,
                    np.where(s.recurs, -s.n_windows, s.n_windows).astype(np.int32),
                )
                for s in segmented
            ]

    anchored = add_python_columns(
        texts, [col("text")], find_anchors, "anchors array<bigint>, sizes array<int>"
    )
    aggs = [first(name).alias(name) for name in ("anchors", "sizes")]
    nodes = anchored.groupBy("key").agg(
        F.min("id").alias("first_id"), (count("*") > 1).alias("is_copied"), *aggs
    )
    return materialize_with_ids(nodes).withColumnRenamed("row_id", "node")


def _find_candidate_segments(nodes: DataFrame, window: int) -> DataFrame:
    """List each text's segments that may contain repeats in `wanted`, as packed (segment index, tile count) pairs."""
    segments = nodes.select(
        "node", "is_copied", posexplode(arrays_zip("anchors", "sizes"))
    )
    segments = segments.select(
        "node", "is_copied", "pos", col("col.anchors").alias("anchor"), "col.sizes"
    )
    anchors = segments.groupBy("anchor").agg(
        (count("*") + count_if(col("is_copied") | (col("sizes") < 0))).alias("n_uses"),
        ceil(F.sum(F.abs("sizes") + window - 1) / TILE_BYTES).alias("n_tiles"),
    )
    shared = join_totals(
        segments, anchors.filter(col("n_uses") > 1), "anchor", "n_uses", spread="node"
    )
    candidates = shared.groupBy("node").agg(
        collect_list(_pack(col("pos"), col("n_tiles"))).alias("wanted")
    )
    return materialize_lookup_table(
        candidates.join(nodes.drop("anchors", "sizes"), "node"), 8 * size("wanted")
    )


def _extract_segments(
    texts: DataFrame, candidates: DataFrame, window: int
) -> DataFrame:
    """Extract the `bytes` of candidate segments from the first copy of each text and assign each a `tile`."""

    def slice_segments(batches: Batches) -> Batches:
        # Duplicate rows all match as the first copy. Emitting their segments once per task is harmless.
        seen = set()
        for batch in batches:
            for chunk in chunk_by_bytes(batch["text"]):
                rows = {
                    row["node"]: row
                    for row in batch[chunk].to_pylist()
                    if row["node"] not in seen
                }
                seen.update(node for node, row in rows.items() if row["is_copied"])
                if rows:
                    yield pa.concat_batches(
                        [
                            _build_segment_batch(window=window, **row)
                            for row in rows.values()
                        ]
                    )

    first_copies = texts.join(candidates, "key").filter(
        col("id").eqNullSafe(col("first_id"))
    )
    schema = "node bigint, is_copied boolean, anchor bigint, n_tiles bigint, start bigint, bytes binary"
    segments = map_batches(
        first_copies.select("node", "is_copied", "wanted", "text"),
        slice_segments,
        schema,
    )
    cell = pmod(xxhash64("node", "start"), "n_tiles")
    tile = struct(
        col("anchor").alias("bucket"),
        when(col("n_tiles") > 1, cell).otherwise(-1).alias("cell"),
    )
    return segments.select(tile.alias("tile"), "node", "is_copied", "start", "bytes")


def _build_segment_batch(
    node: int, is_copied: bool, wanted: list[int], text: bytes, window: int
) -> pa.RecordBatch:
    segment_idx, n_tiles = _unpack(np.array(wanted))
    anchors, starts, n_windows, _ = (
        values[segment_idx] for values in segment_text(text, window)
    )
    ends = starts + n_windows + window - 1
    return pa.record_batch(
        {
            "node": np.full(len(starts), node),
            "is_copied": np.full(len(starts), is_copied),
            "anchor": anchors,
            "n_tiles": n_tiles,
            "start": starts,
            "bytes": [
                text[start:end] for start, end in zip(starts.tolist(), ends.tolist())
            ],
        }
    )


def _find_repeats_in_tiles(
    batch: pa.RecordBatch, tiles: list[slice], window: int
) -> Batches:
    ends = np.cumsum(pc.binary_length(batch["bytes"]).to_numpy())
    for group in find_key_runs(ends[[tile.stop - 1 for tile in tiles]] // _SORT_BYTES):
        repeats = _find_repeats_in_segments(
            batch[tiles[group][0].start : tiles[group][-1].stop], window
        )
        yield pa.record_batch({name: [values] for name, values in repeats.items()})


def _find_repeats_in_segments(segments: pa.RecordBatch, window: int) -> dict:
    """Return the spans repeated within these segments and the windows that may also occur in other tiles."""
    encoded = segments["bytes"].dictionary_encode()
    codes = encoded.indices.to_numpy()
    unique_segments = encoded.dictionary.to_pylist()
    node, start, is_copied = (
        segments[name].to_numpy(zero_copy_only=False)
        for name in ("node", "start", "is_copied")
    )
    text = b"".join(unique_segments)
    sizes = np.fromiter(map(len, unique_segments), int)
    offsets = np.cumsum(sizes) - sizes

    # Identical segments are sorted once, with their windows weighted by the number of occurrences.
    freq = np.zeros(len(text), np.int32)
    freq[concat_ranges(offsets, sizes - window + 1)] = np.repeat(
        np.bincount(codes, 1 + is_copied), sizes - window + 1
    )
    positions, is_group_start = group_equal_substrings(text, freq > 0, window)
    is_repeat = np.zeros(len(text), bool)
    is_repeat[positions] = (
        ~is_group_start | ~np.append(is_group_start[1:], True) | (freq[positions] > 1)
    )

    run_starts, run_ends = (
        np.flatnonzero(np.diff(is_repeat, prepend=False)).reshape(-1, 2).T
    )
    run_lo, run_hi = run_starts.searchsorted([offsets[codes], (offsets + sizes)[codes]])
    run_idx = concat_ranges(run_lo, run_hi - run_lo)
    row_idx = np.repeat(np.arange(len(codes)), run_hi - run_lo)
    shift = start - offsets[codes]
    spans = _pack(
        run_starts[run_idx] + shift[row_idx],
        run_ends[run_idx] + shift[row_idx] + window - 1,
    )

    first_rows = np.unique(codes, return_index=True)[1]
    is_salted = np.repeat(
        segments["tile"].field("cell").to_numpy()[first_rows] >= 0, sizes
    )
    open_pos = positions[is_group_start & is_salted[positions]]
    open_rows = first_rows[offsets.searchsorted(open_pos, "right") - 1]
    digests = b"".join(
        xxhash.xxh3_128_digest(text[pos : pos + window]) for pos in open_pos.tolist()
    )
    high, low = np.frombuffer(digests, np.int64).reshape(-1, 2).T.copy()
    return {
        "node": node[row_idx],
        "span": spans,
        "open_node": node[open_rows],
        "open_span": _pack(
            open_pos + shift[open_rows], open_pos + shift[open_rows] + window
        )
        * ~is_repeat[open_pos],
        "high": high,
        "low": low,
    }


def _find_repeats_across_tiles(tile_results: DataFrame) -> DataFrame:
    """Find windows that are unique within their tile but occur in another. Those already reported have span 0."""
    windows = tile_results.select(inline(arrays_zip(*_OPEN_WINDOWS)))
    counted = windows.withColumn(
        "n_tiles", count("*").over(Window.partitionBy("high", "low"))
    )
    return counted.filter((col("n_tiles") > 1) & (col("open_span") != 0)).select(
        "open_node", "open_span"
    )


def _remove_spans(raw: bytes, packed: list[int] | None) -> tuple:
    if not packed:
        return [], raw
    starts, ends = _unpack(np.sort(packed))
    ends = np.maximum.accumulate(ends)
    has_gap = starts[1:] > ends[:-1]
    starts, ends = (
        starts[np.append(True, has_gap)].tolist(),
        ends[np.append(has_gap, True)].tolist(),
    )
    return list(zip(starts, ends)), b"".join(
        raw[end:start] for end, start in zip([0, *ends], [*starts, None])
    )


def _pack(high: Column | np.ndarray, low: Column | np.ndarray):
    """Pack two 31-bit integers into one bigint, since arrays of integers are far smaller than arrays of structs."""
    return high * (1 << 32) + low


def _unpack(packed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(packed, 1 << 32)
