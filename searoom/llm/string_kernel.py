"""The gap-weighted subsequence kernel (Lodhi et al., 2002) with lambda pruning (Seewald and Kleedorfer, 2007).

Word similarity is measured by shared subsequences. An occurrence is down-weighted by `decay` for each skipped
character. Occurrences with more than `max_gaps` gaps are pruned, which keeps the cost linear in word length.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import combinations
from typing import NamedTuple

import numpy as np

from searoom.llm.arrays import changes, concat_ranges, find_key_runs, mix64

# Width of the hash that identifies a subsequence. The rest of the 32 bits hold the occurrence's gap count.
_CODE_BITS = 22
_GAP_BITS = 32 - _CODE_BITS
_GAP_MASK = (1 << _GAP_BITS) - 1
_BLOCK_WORDS = 256


class SparseFeatures(NamedTuple):
    """Sparse vectors in coordinate (COO) format: a word index, subsequence hash code and weight per entry."""

    words: np.ndarray
    codes: np.ndarray
    weights: np.ndarray


@dataclass(frozen=True)
class SubsequenceKernel:
    """Normalized kernel over subsequences of the given lengths. Word boundaries count as characters."""

    lengths: tuple[int, ...] = (3, 4)
    decay: float = 0.6
    max_gaps: int = 2

    def matrix(self, words: Sequence[str], landmarks: Sequence[str]) -> np.ndarray:
        """Compute the kernel matrix between words and landmarks."""
        basis = self.features(landmarks)
        basis = SparseFeatures(
            *(values[np.argsort(basis.codes, kind="stable")] for values in basis)
        )
        matrix = np.empty((len(words), len(landmarks)))
        for indices, block in self._blocks(words):
            match_starts = np.searchsorted(basis.codes, block.codes)
            n_matches = (
                np.searchsorted(basis.codes, block.codes, "right") - match_starts
            )
            matches = concat_ranges(match_starts, n_matches)
            cells = (
                np.repeat(block.words, n_matches) * len(landmarks)
                + basis.words[matches]
            )
            products = np.repeat(block.weights, n_matches) * basis.weights[matches]
            matrix[indices] = np.bincount(
                cells, products, len(indices) * len(landmarks)
            ).reshape(len(indices), -1)
        return matrix

    def fold(self, landmarks: Sequence[str], coefficients: np.ndarray) -> np.ndarray:
        """Sum the weighted landmarks into one weight per subsequence, so scoring costs the same as for one landmark."""
        basis = self.features(landmarks)
        feature_weights = np.zeros(1 << _CODE_BITS, np.float32)
        np.add.at(
            feature_weights,
            basis.codes,
            (basis.weights * coefficients[basis.words]).astype(np.float32),
        )
        return feature_weights

    def against(self, words: Sequence[str], feature_weights: np.ndarray) -> np.ndarray:
        """Compute `matrix(words, landmarks) @ coefficients` from the weights returned by `fold`."""
        scores = np.empty(len(words))
        for indices, block in self._blocks(words):
            scores[indices] = np.bincount(
                block.words,
                block.weights * feature_weights.take(block.codes),
                len(indices),
            )
        return scores

    def features(self, words: Sequence[str]) -> SparseFeatures:
        """Return L2-normalized feature vectors for one or more words. Their inner products are the kernel values."""
        blocks = [
            (indices[block.words], block.codes, block.weights)
            for indices, block in self._blocks(words)
        ]
        return SparseFeatures(*map(np.concatenate, zip(*blocks)))

    def _blocks(
        self, words: Sequence[str]
    ) -> Iterator[tuple[np.ndarray, SparseFeatures]]:
        """Yield the indices and feature vectors of each block of equal-length words."""
        sizes = np.fromiter(map(len, words), int, len(words))
        by_size = np.argsort(sizes, kind="stable")
        for run in find_key_runs(sizes[by_size]):
            for start in range(run.start, run.stop, _BLOCK_WORDS):
                indices = by_size[start : min(start + _BLOCK_WORDS, run.stop)]
                padded = "".join([f" {words[i]} " for i in indices.tolist()]).encode(
                    "utf-32-le"
                )
                yield indices, self._vectors(
                    np.frombuffer(padded, "<u4").reshape(len(indices), -1)
                )

    def _vectors(self, characters: np.ndarray) -> SparseFeatures:
        size = characters.shape[1]
        shifted = np.ascontiguousarray(characters.T, np.uint64) << 8
        by_rank = [
            mix64(shifted + rank).astype(np.uint32) << _GAP_BITS
            for rank in range(max(self.lengths))
        ]
        occurrences = [np.empty((0, len(characters)), np.uint32)]
        for offsets in self._shapes:
            if (n_starts := size - offsets[-1]) > 0:
                hashes = (
                    by_rank[rank][offset : offset + n_starts]
                    for rank, offset in enumerate(offsets)
                )
                occurrences.append(sum(hashes, offsets[-1] + 1 - len(offsets)))
        by_word = np.ascontiguousarray(np.concatenate(occurrences).T)
        by_word.sort(axis=1)
        codes = by_word.ravel() >> _GAP_BITS
        stride = max(by_word.shape[1], 1)
        is_run_start = changes(codes)
        is_run_start[::stride] = True
        starts = np.flatnonzero(is_run_start)
        decays = (self.decay ** np.arange(self.max_gaps + 1)).take(
            by_word.ravel() & _GAP_MASK
        )
        weights = np.bincount(np.cumsum(is_run_start) - 1, decays)
        words = starts // stride
        return SparseFeatures(
            words,
            codes.take(starts),
            weights / np.sqrt(np.bincount(words, weights**2)).take(words),
        )

    @cached_property
    def _shapes(self) -> list[tuple[int, ...]]:
        """All allowed gap patterns, as character offsets from the start of an occurrence."""
        return [
            (0, *offsets)
            for length in self.lengths
            for offsets in combinations(range(1, length + self.max_gaps), length - 1)
        ]
