"""Column expressions for processing the spans of a long text in near-linear time."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    concat,
    decode,
    encode,
    floor,
    greatest,
    lit,
    sequence,
    size,
    substring,
    transform,
)

_BLOCK_SIZE = 64
# Prepended to each slice so that decoding does not strip a byte order mark that belongs to the text.
_UTF_32_BOM = b"\x00\x00\xfe\xff"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Inlined in a lambda, it would be evaluated per element."""
    return transform(F.array(value), body)[0]


def prefix_scan(values: Column, merge: Callable[[Column, Column], Column]) -> Column:
    """Aggregate every prefix of an integer array with `merge`, starting from 0 and including the empty prefix."""

    def scan(items: Column) -> Column:
        def fold_slice(
            array: Column, offset: Column | int, length: Column | int, initial: Column
        ) -> Column:
            return aggregate(F.slice(array, offset + 1, length), initial, merge)

        def scan_within_blocks(carry_ins: Column) -> Column:
            prefix_lengths = sequence(lit(0), size(items))
            return transform(
                prefix_lengths,
                lambda n: fold_slice(
                    items,
                    n - n % _BLOCK_SIZE,
                    n % _BLOCK_SIZE,
                    carry_ins[floor(n / _BLOCK_SIZE)],
                ),
            )

        block_offsets = sequence(lit(0), size(items), lit(_BLOCK_SIZE))
        block_totals = transform(
            block_offsets, lambda offset: fold_slice(items, offset, _BLOCK_SIZE, lit(0))
        )
        block_prefixes = let(
            block_totals,
            lambda totals: transform(
                totals, lambda _, block_idx: fold_slice(totals, 0, block_idx, lit(0))
            ),
        )
        return let(block_prefixes, scan_within_blocks)

    return let(values, scan)


def encode_code_points(text: Column) -> Column:
    """Encode a text as fixed-width UTF-32, so that `slice_code_points` need not scan it from the start."""
    return encode(text, "UTF-32")


def slice_code_points(code_points: Column, start: Column, end: Column) -> Column:
    """Return the substring in the zero-based range [`start`, `end`), clamped to the bounds of the text."""
    start = greatest(start, lit(0))
    return decode(
        concat(
            lit(_UTF_32_BOM), substring(code_points, 4 * start + 1, 4 * (end - start))
        ),
        "UTF-32",
    )
