"""Line-level deduplication of boilerplate shared by many documents, such as menus, notices and signatures.

Two Bloom filters track the hashes of lines seen once and seen twice. Only lines that pass the seen-twice filter
are shuffled, and these are counted by exact text, so false positives add work but never change the result.

Each hash sets four bits in one 64-bit word. Filters from different chunks therefore merge word by word
(a bit is seen twice if both saw it once, or either saw it twice), so no task needs a whole filter to merge.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    explode,
    inline,
    lit,
    posexplode,
    size,
    split,
    struct,
    when,
)

from searoom.llm.arrays import chunk_by_bytes, changes, find_key_runs
from searoom.llm.frames import (
    Chunks,
    add_python_columns,
    column,
    digest,
    sanitize_text_column,
    unique_column_name,
)
from searoom.llm.lookups import (
    left_join_lookup,
    fits_broadcast,
    materialize_lookup_table,
)
from searoom.llm.salting import join_salted, join_totals
from searoom.operators.batches import Batches, map_batches
from searoom.sources.workspace import materialize

# Number of Bloom filter words per shard. A task merges one shard at a time.
SHARD_WORDS = 1 << 16
# Each of a hash's four bits falls in a separate 16-bit quarter of the word.
_QUARTERS = (0, 16, 32, 48)


def drop_repeated_lines(
    docs: DataFrame,
    min_documents: int = 10,
    min_chars: int = 1,
    keep_first: bool = False,
    bits_per_line: float = 16,
    text_column: str = "text",
    id_column: str = "doc_id",
) -> DataFrame:
    """Add `n_lines`, `n_dropped` and `kept_text`, the text without lines found in at least `min_documents` documents.

    Lines are split on line feeds and compared after ASCII whitespace trimming and ASCII lowercasing. Lines
    shorter than `min_chars` after normalization are always kept. With `keep_first`, each line's first
    occurrence by id (nulls last) and position is kept. Ties between equal ids are broken by text.

    A null or empty text counts as one empty line; texts and lines may be of any length. Every row counts as a
    document, and duplicate rows get the same result.
    Preserves all rows and replaces same-named columns. Empty input gives empty output.
    """
    if min_documents < 2:
        raise ValueError("A line is repeated only if it is in two documents or more")
    join_key = digest(
        concat_ws(
            ":",
            coalesce(column(id_column).cast("string"), lit("")),
            sanitize_text_column(text_column),
        )
    )
    texts = docs.select(
        join_key.alias("key"),
        column(id_column).alias("id"),
        sanitize_text_column(text_column).alias("text"),
    )
    n_lines = texts.agg(F.sum(size(split("text", "\n")))).first()[0] or 0
    n_words = int(n_lines * bits_per_line) // 64 + 1

    duplicate_filter = _build_duplicate_filter(texts, n_words, min_chars)
    probe = _probe_by_broadcast if fits_broadcast(8 * n_words) else _probe_by_join
    positions_to_drop = _confirm(
        materialize(probe(texts, duplicate_filter, n_words, min_chars)),
        min_documents,
        keep_first,
    )

    def drop_lines(chunks: Chunks) -> Iterator[list]:
        for raw_texts, positions in chunks:
            yield list(map(_remove_lines, raw_texts, positions))

    positions_column = unique_column_name(docs, "places")
    joined = left_join_lookup(
        docs,
        join_key,
        positions_to_drop.toDF("key", positions_column),
        4 * size(positions_column),
    )
    schema = "n_lines bigint, n_dropped bigint, kept_text string"
    return add_python_columns(
        joined,
        [sanitize_text_column(text_column).cast("binary"), col(positions_column)],
        drop_lines,
        schema,
    ).drop(positions_column)


def _build_duplicate_filter(
    texts: DataFrame, n_words: int, min_chars: int
) -> DataFrame:
    """Build the seen-twice filter, one row per shard: the indices of `words` that can match, and their `bits`."""

    def build_partial_filters(batches: Batches) -> Batches:
        for batch in batches:
            for chunk_slice in chunk_by_bytes(batch["text"]):
                lines = [
                    line
                    for raw in batch["text"][chunk_slice].to_pylist()
                    for line in _index_lines(raw, min_chars)
                ]
                words, masks = _hash_to_filter_bits(lines, n_words)
                words, once, twice = _merge(words, masks, np.zeros_like(masks))
                if shards := find_key_runs(words // SHARD_WORDS):
                    packed = [
                        np.stack(
                            [words[shard], once[shard], twice[shard]], axis=1
                        ).tobytes()
                        for shard in shards
                    ]
                    shard_ids = [words[shard.start] // SHARD_WORDS for shard in shards]
                    yield pa.record_batch({"shard": shard_ids, "entries": packed})

    def merge_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merged = np.empty((0, 3), np.int64)
        for batch in batches:
            entries = np.frombuffer(
                b"".join(batch["entries"].to_pylist()), np.int64
            ).reshape(-1, 3)
            merged = np.stack(_merge(*np.concatenate([merged, entries]).T), axis=1)
        words, _, twice = merged.T
        can_match = np.all([(twice >> shift) & 0xFFFF for shift in _QUARTERS], axis=0)
        yield pa.record_batch({"words": [words[can_match]], "bits": [twice[can_match]]})

    partial_filters = map_batches(
        texts.select(col("text").cast("binary")),
        build_partial_filters,
        "shard bigint, entries binary",
    )
    return partial_filters.groupBy("shard").applyInArrow(
        merge_shard, "words array<bigint>, bits array<bigint>"
    )


def _probe_by_broadcast(
    texts: DataFrame, twice: DataFrame, n_words: int, min_chars: int
) -> DataFrame:
    """Find candidate duplicate lines using a filter that is small enough to broadcast."""
    bits = np.zeros(n_words, np.int64)
    shards = twice.toArrow()
    bits[shards["words"].combine_chunks().flatten().to_numpy()] = (
        shards["bits"].combine_chunks().flatten()
    )
    broadcast_filter = texts.sparkSession.sparkContext.broadcast(bits)

    def probe_filter(lines: list[bytes]) -> list[int]:
        words, masks = _hash_to_filter_bits(lines, n_words)
        return np.flatnonzero(broadcast_filter.value[words] & masks == masks).tolist()

    return _select_lines(texts, probe_filter, min_chars)


def _probe_by_join(
    texts: DataFrame, twice: DataFrame, n_words: int, min_chars: int
) -> DataFrame:
    """Find candidate duplicate lines by joining their hashes, without the text, to a filter of any size."""

    def hash_lines(chunks: Chunks) -> Iterator[list]:
        for (raw_texts,) in chunks:
            yield [
                _hash_to_filter_bits(list(_index_lines(raw, min_chars)), n_words)
                for raw in raw_texts
            ]

    line_hashes = add_python_columns(
        texts,
        [col("text").cast("binary")],
        hash_lines,
        "words array<bigint>, masks array<bigint>",
    )
    line_hashes = materialize(line_hashes.select("key", "words", "masks"))
    probes = line_hashes.select("key", posexplode(arrays_zip("words", "masks"))).select(
        "key", "pos", "col.*"
    )
    hits = join_salted(
        probes, twice.select(inline(arrays_zip("words", "bits"))), "words", spread="key"
    )
    hits = hits.filter(col("bits").bitwiseAND(col("masks")) == col("masks"))
    candidate_indices = materialize_lookup_table(
        hits.groupBy("key").agg(collect_set("pos").alias("chosen")), 4 * size("chosen")
    )
    return _select_lines(
        texts.join(candidate_indices, "key"),
        lambda _, indices: indices,
        min_chars,
        "chosen",
    )


def _select_lines(
    texts: DataFrame, selector: Callable, min_chars: int, *extra_columns: str
) -> DataFrame:
    """Return one row per document and distinct `line` picked by `selector`, with its positions in `places`."""

    def select_candidates(raw: bytes, *args) -> tuple:
        lines = list(_index_lines(raw, min_chars).items())
        return ([lines[idx] for idx in selector([line for line, _ in lines], *args)],)

    def find_candidates(chunks: Chunks) -> Iterator[list]:
        for chunk in chunks:
            yield list(map(select_candidates, *chunk))

    inputs = [col("text").cast("binary"), *map(col, extra_columns)]
    candidates = add_python_columns(
        texts,
        inputs,
        find_candidates,
        "suspects array<struct<line: binary, places: array<int>>>",
    )
    return candidates.select("key", "id", inline("suspects"))


def _confirm(suspects: DataFrame, min_documents: int, keep_first: bool) -> DataFrame:
    """Verify candidates by exact count and return each document's line positions to drop as `places`."""
    sort_key = struct(col("id").isNull().alias("last"), "id", "key")
    aggregations = [
        count("*").alias("n_documents"),
        *([F.min(sort_key).alias("first")] if keep_first else []),
    ]
    repeated_lines = (
        suspects.groupBy("line")
        .agg(*aggregations)
        .filter(col("n_documents") >= min_documents)
    )
    positions = col("places")
    if keep_first:
        positions = when(
            col("key") == col("first.key"), F.slice(positions, 2, size(positions))
        ).otherwise(positions)
    positions_to_drop = join_totals(
        suspects, repeated_lines, "line", "n_documents", spread="key"
    ).select("key", explode(positions))
    return positions_to_drop.groupBy("key").agg(collect_set("col").alias("places"))


def _index_lines(raw: bytes, min_chars: int) -> dict[bytes, list[int]]:
    """Map each distinct normalized line of at least `min_chars` characters to its positions in the text."""
    positions = defaultdict(list)
    for position, line in enumerate(map(bytes.strip, raw.lower().split(b"\n"))):
        if (
            len(line) >= 4 * min_chars
            or len(line.decode(errors="replace")) >= min_chars
        ):
            positions[line].append(position)
    return positions


def _hash_to_filter_bits(
    lines: list[bytes], n_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each line's Bloom filter word index and its bitmask within that word."""
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, lines), np.uint64, len(lines))
    masks = sum(1 << (shift + ((hashes >> (shift // 4)) & 15)) for shift in _QUARTERS)
    return ((hashes >> 16) % n_words).view(np.int64), masks.view(np.int64)


def _merge(
    words: np.ndarray, once: np.ndarray, twice: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge the seen-once and seen-twice filter entries that share a word index."""
    order = np.argsort(words)
    words = words[order]
    once = once[order]
    twice = twice[order]
    while not changes(words).all():
        pair_starts = np.flatnonzero(
            (np.arange(len(words)) - np.searchsorted(words, words)) % 2 == 0
        )
        in_either = np.bitwise_or.reduceat(once, pair_starts)
        in_exactly_one = np.bitwise_xor.reduceat(once, pair_starts)
        words = words[pair_starts]
        once = in_either
        twice = np.bitwise_or.reduceat(twice, pair_starts) | (
            in_either & ~in_exactly_one
        )
    return words, once, twice


def _remove_lines(raw: bytes, places: list[int] | None) -> tuple:
    lines = raw.split(b"\n")
    positions_to_drop = set(places or ())
    return (
        len(lines),
        len(positions_to_drop),
        b"\n".join(
            line
            for position, line in enumerate(lines)
            if position not in positions_to_drop
        ),
    )
