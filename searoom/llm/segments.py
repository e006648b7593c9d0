"""Split texts into overlapping segments so that equal windows fall in segments with equal anchors.

A window's anchor is its minimizer (Roberts et al., 2004): the smallest hash of its q-grams. It depends only on
the window's content and is usually shared by adjacent windows. A segment covers a run of windows with one anchor.
"""

from typing import NamedTuple

import numpy as np

from searoom.llm.arrays import changes, mix64
from searoom.llm.bucket_pointers import Q, encode_q_grams

_WINDOWS_PER_CHUNK = 1 << 15


class Segments(NamedTuple):
    """Parallel arrays of each segment's anchor, start offset, window count, and whether its anchor recurs nearby.

    Two windows in the same segment can be equal only if the anchor recurs.
    """

    anchors: np.ndarray
    starts: np.ndarray
    n_windows: np.ndarray
    recurs: np.ndarray


def segment_text(text: bytes, window: int) -> Segments:
    """Split a text of at least `window` bytes into ordered segments. Each window belongs to exactly one."""
    starts = range(0, len(text) - window + 1, _WINDOWS_PER_CHUNK)
    parts = [
        _segment_chunk(
            text[start : start + _WINDOWS_PER_CHUNK + window - 1], start, window
        )
        for start in starts
    ]
    return Segments(*map(np.concatenate, zip(*parts)))


def _segment_chunk(chunk: bytes, offset: int, window: int) -> Segments:
    # Shorter q-grams would produce fewer segments, but any common phrase could become a hot key.
    hashes = mix64(encode_q_grams(chunk)[: len(chunk) - Q + 1])
    gram_size = Q
    while 4 * gram_size <= window:
        hashes = mix64(3 * hashes[:-gram_size] + hashes[gram_size:])
        gram_size = 2 * gram_size
    minimizers, covered = hashes, gram_size
    while covered < window:
        step = min(covered - gram_size + 1, window - covered)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        covered = covered + step
    starts = np.flatnonzero(changes(minimizers))
    anchors = minimizers[starts]
    low_hashes = np.sort(hashes[hashes <= anchors.max()])
    recurs = (
        low_hashes.searchsorted(anchors, "right") - low_hashes.searchsorted(anchors) > 1
    )
    return Segments(
        anchors.view(np.int64),
        starts + offset,
        np.append(starts[1:], len(minimizers)) - starts,
        recurs,
    )
