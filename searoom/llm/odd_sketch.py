"""Word shingling, MinHash signatures and odd sketches (Mitzenmacher, Pagh and Pham, 2014).

An odd sketch flips one bit per MinHash sample. Samples that two texts share cancel out in the XOR of their
sketches, so its population count measures only the few that differ. This makes the sketch accurate at high
similarities, at a fraction of the size of the full signature.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np
import xxhash

from searoom.llm.arrays import changes, mix64

_SHINGLE_BATCH_SIZE = 512
# Margin of the sketch filter, in standard deviations, for a pair exactly at the similarity threshold.
_TOLERANCE = 5


@dataclass(frozen=True)
class MinHashSettings:
    """Similarity threshold and MinHash LSH parameters for near-duplicate detection.

    A pair with similarity s shares no band with probability (1 - s ** band_samples) ** n_bands. With the
    defaults, this false negative rate is 2e-6 at the threshold and 5e-9 at 0.8.
    """

    shingle_words: int = 5
    threshold: float = 0.75
    n_bands: int = 48
    band_samples: int = 5
    n_samples: int = 512
    sketch_bits: int = 2048

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or self.n_bands * self.band_samples > self.n_samples
            or self.sketch_bits % 64
        ):
            raise ValueError(
                "Need a threshold in (0, 1], samples for all bands and a sketch of whole 64-bit words"
            )

    def shingles(self, raw_text: bytes) -> np.ndarray:
        """Return the sorted, distinct 64-bit shingle hashes. A text with some words but too few forms one shingle."""
        words = raw_text.lower().split()
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
        )
        shingles = mix64(hashes)
        for offset in range(1, min(self.shingle_words, len(words))):
            shingles = mix64(shingles[:-1] + hashes[offset:])
        shingles.sort()
        return shingles[changes(shingles)]

    def signature(self, shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the LSH band keys and the odd sketch of a non-empty shingle set."""
        odd_hashes = shingles.astype(np.uint32) | 1
        samples = np.full(self.n_samples, np.iinfo(np.uint32).max, np.uint32)
        for start in range(0, len(odd_hashes), _SHINGLE_BATCH_SIZE):
            permuted = (
                odd_hashes[start : start + _SHINGLE_BATCH_SIZE, None]
                * self._multipliers
            )
            np.minimum(samples, permuted.min(axis=0), out=samples)
        sample_hashes = mix64(
            samples + (np.arange(self.n_samples, dtype=np.uint64) << 32)
        )
        bands = (
            sample_hashes[: self.n_bands * self.band_samples]
            .reshape(self.n_bands, -1)
            .sum(axis=1)
        )
        flip_counts = np.bincount(
            (sample_hashes % self.sketch_bits).view(np.int64),
            minlength=self.sketch_bits,
        )
        return bands.view(np.int64), np.packbits(flip_counts & 1).view(np.int64)

    def are_similar(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Return whether two full, non-empty shingle sets meet the Jaccard threshold, using exact arithmetic."""
        intersection_size = int(
            np.count_nonzero(
                left.take(np.searchsorted(left, right), mode="clip") == right
            )
        )
        return intersection_size * self._ratio.denominator >= self._ratio.numerator * (
            len(left) + len(right) - intersection_size
        )

    @cached_property
    def max_sketch_distance(self) -> int:
        """Upper confidence bound on the Hamming distance between the sketches of a pair at the threshold."""
        expected_mismatches = self.n_samples * (1 - self.threshold)
        load = 4 * expected_mismatches / self.sketch_bits
        parity_bias = math.exp(-load)
        sampling_variance = 4 * parity_bias**2 * expected_mismatches * self.threshold
        collision_variance = (
            self.sketch_bits / 4 * (1 - parity_bias**2 * (1 + 2 * load))
        )
        return math.ceil(
            self.sketch_bits / 2 * (1 - parity_bias)
            + _TOLERANCE * math.sqrt(sampling_variance + collision_variance)
        )

    @cached_property
    def _ratio(self) -> Fraction:
        return Fraction(str(self.threshold))

    @cached_property
    def _multipliers(self) -> np.ndarray:
        """One multiplier per MinHash sample. Each is odd, so it permutes the odd 32-bit integers."""
        return (
            mix64(np.arange(1, self.n_samples + 1, dtype=np.uint64)).astype(np.uint32)
            | 1
        )


def sketch_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the Hamming distances between sketches stored as 64-bit words along the last axis."""
    return np.bitwise_count((left ^ right).view(np.uint64)).sum(axis=-1, dtype=np.int32)
