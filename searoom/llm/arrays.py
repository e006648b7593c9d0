"""Array utilities for code that runs on executors."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20


def chunk_by_bytes(
    values: pa.Array, target_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Yield consecutive slices of `values` that exceed `target_bytes` by at most one value."""
    sizes = pc.binary_length(values).fill_null(0).to_numpy()
    yield from find_key_runs((np.cumsum(sizes) - sizes) // target_bytes)


def find_key_runs(*keys: np.ndarray) -> list[slice]:
    """Return a slice for each run of consecutive rows in which all keys are constant."""
    boundaries = [
        *np.flatnonzero(np.any(list(map(changes, keys)), axis=0)).tolist(),
        len(keys[0]),
    ]
    return list(map(slice, boundaries, boundaries[1:]))


def changes(keys: np.ndarray) -> np.ndarray:
    """Return a mask of the keys that differ from the previous key. The first element is always True."""
    is_run_start = np.ones(len(keys), bool)
    np.not_equal(keys[1:], keys[:-1], out=is_run_start[1:])
    return is_run_start


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges given by `starts` and `lengths`."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)
