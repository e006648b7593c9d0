"""Suffix sorting by bucket-pointer refinement (Schürmann and Stoye, 2007), down to a given depth.

Suffixes are first bucketed by their leading q-gram, and each keeps a pointer to its bucket. Suffixes in
the same bucket share an h-byte prefix, so they can be sorted by the pointers of the suffixes at offset h.
Pointers are updated in place, so later buckets sort on the already refined pointers of earlier buckets
and often need no further pass.
"""

import numpy as np

from searoom.llm.arrays import changes

Q = 8
# Buckets are refined in batches of about this many suffixes; pointers are updated after each batch.
_SUFFIXES_AT_ONCE = 1 << 14


def encode_q_grams(text: bytes) -> np.ndarray:
    """Encode the `Q` bytes at each position as an order-preserving integer, zero-padding past the end."""
    return np.ndarray(len(text), ">u8", text + bytes(Q), strides=1).astype(np.uint64)


def sort_suffixes(q_grams: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array, sorted by at least the first `depth` bytes, and each suffix's bucket pointer.

    A pointer is the bucket's start index in the array. Suffixes with the same pointer share a `depth`-byte prefix.
    """
    size = len(q_grams)
    suffixes = np.argsort(q_grams)
    pointers = np.full(size + depth, -1)
    tied_indices = _split_buckets(
        np.arange(size), suffixes, q_grams[suffixes], pointers
    )
    offset = Q
    while offset < depth and len(tied_indices):
        batch_starts = np.searchsorted(
            tied_indices, pointers[suffixes[tied_indices[::_SUFFIXES_AT_ONCE]]]
        )
        remaining = []
        for indices in filter(len, np.split(tied_indices, batch_starts)):
            batch_suffixes = suffixes[indices]
            keys = (
                pointers[batch_suffixes] * (size + 1)
                + pointers[batch_suffixes + offset]
            )
            order = np.argsort(keys, kind="stable")
            suffixes[indices] = batch_suffixes = batch_suffixes[order]
            remaining.append(
                _split_buckets(indices, batch_suffixes, keys[order], pointers)
            )
        tied_indices = np.concatenate(remaining)
        offset *= 2
    return suffixes, pointers


def group_equal_substrings(
    text: bytes, is_start: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the marked positions in suffix order, and whether each starts a run of equal `length`-byte substrings.

    Every marked position must have at least `length` bytes remaining, and `length` must be at least `Q`.
    """
    q_grams = encode_q_grams(text)
    suffixes, pointers = sort_suffixes(q_grams, length)
    starts = suffixes[is_start[suffixes]]
    is_run_start = changes(pointers[starts])
    # In-place refinement can sort deeper than requested, separating neighbours that differ only after `length` bytes.
    merge_candidates = np.flatnonzero(is_run_start)[1:]
    for offset in (length - Q, *range(0, length - Q, Q)):
        merge_candidates = merge_candidates[
            q_grams[starts[merge_candidates] + offset]
            == q_grams[starts[merge_candidates - 1] + offset]
        ]
    is_run_start[merge_candidates] = False
    return starts, is_run_start


def _split_buckets(
    indices: np.ndarray, suffixes: np.ndarray, keys: np.ndarray, pointers: np.ndarray
) -> np.ndarray:
    """Bucket sorted suffixes by key, updating `pointers` in place. Return the indices in non-singleton buckets."""
    is_bucket_start = changes(keys)
    pointers[suffixes] = np.maximum.accumulate(indices * is_bucket_start)
    return indices[~(is_bucket_start & np.append(is_bucket_start[1:], True))]
