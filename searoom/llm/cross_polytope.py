"""Cross-polytope LSH for angular distance (Andoni, Indyk, Laarhoven, Razenshteyn and Schmidt, 2015).

Each vector is rotated by three rounds of random sign flips and a fast Hadamard transform, then hashed to the
nearest signed axis. A bucket key combines several such hashes. A neighbour in a different bucket most likely
hashed to one of the next-nearest axes, so those buckets are probed too (multi-probe LSH).
"""

import math
from dataclasses import dataclass, replace

import numpy as np

from searoom.llm.arrays import mix64

_SIGN_PASSES = 3
# Lower dimensions allow too few distinct rotations, so shorter vectors are zero-padded.
_MIN_DIMENSIONS = 32
# This many buckets per probe keeps collisions between dissimilar vectors rare.
_BUCKETS_PER_PROBE = 10
_TRIAL_PAIRS = 2000


@dataclass(frozen=True)
class CrossPolytope:
    """Cross-polytope LSH tables. More hashes per table shrink buckets; more tables and probes improve recall."""

    n_tables: int = 12
    hashes_per_table: int = 3
    n_probes: int = 5
    seed: int = 0

    @classmethod
    def suited_to(
        cls, counts_by_dim: dict[int, int], min_cosine: float, miss_rate: float = 1e-6
    ) -> "CrossPolytope":
        """Tune the tables for a false negative rate of about `miss_rate` on pairs at `min_cosine`.

        Hashes per table scale with the vector count for each dimensionality, so buckets stay sparse. The number
        of tables follows from the collision probability of a single table, estimated on random pairs.
        """
        counts_by_dim = counts_by_dim or {_MIN_DIMENSIONS: 1}
        required_hashes = (
            math.log(n * cls.n_probes * _BUCKETS_PER_PROBE, 2 * _padded_dimension(dim))
            for dim, n in counts_by_dim.items()
        )
        single_table = cls(n_tables=1, hashes_per_table=math.ceil(max(required_hashes)))
        bases = np.linalg.qr(
            np.random.default_rng(0).normal(
                size=(_TRIAL_PAIRS, _padded_dimension(max(counts_by_dim)), 2)
            )
        ).Q
        left = bases[..., 0]
        right = bases @ [min_cosine, math.sqrt(1 - min_cosine**2)]
        n_collisions = (
            single_table.probes(left) == single_table.probes(right)[..., :1]
        ).sum()
        return replace(
            single_table,
            n_tables=math.ceil(
                math.log(miss_rate, 1 - (n_collisions + 1) / (_TRIAL_PAIRS + 2))
            ),
        )

    def probes(self, vectors: np.ndarray) -> np.ndarray:
        """Return bucket keys indexed by (vector, table, probe). The first probe is the vector's own bucket."""
        dim = vectors.shape[1]
        padded = np.pad(vectors.T, [(0, _padded_dimension(dim) - dim), (0, 0)]).astype(
            np.float32, order="C"
        )
        return np.stack(
            [
                self._probe_table(padded, table_idx)
                for table_idx in range(self.n_tables)
            ],
            axis=1,
        ).view(np.int64)

    def _probe_table(self, columns: np.ndarray, table_idx: int) -> np.ndarray:
        """Beam-search one table for the lowest-cost bucket keys, scored by squared gaps to the nearest axes."""
        n_vectors = columns.shape[1]
        keys = np.full((n_vectors, 1), table_idx << 32, np.uint64)
        costs = np.zeros((n_vectors, 1))
        for hash_idx in range(self.hashes_per_table):
            rotated = self._rotate(
                columns, table_idx * self.hashes_per_table + hash_idx
            ).T
            axes = np.argsort(-np.abs(rotated), axis=1)[:, : self.n_probes]
            values = np.take_along_axis(rotated, axes, axis=1)
            vertices = (2 * axes + (values < 0)).astype(np.uint64)
            keys = mix64(keys[:, :, None] + vertices[:, None]).reshape(n_vectors, -1)
            costs = (
                costs[:, :, None]
                + (np.abs(values[:, :1]) - np.abs(values))[:, None] ** 2
            ).reshape(n_vectors, -1)
            best = np.argsort(costs, axis=1, kind="stable")[:, : self.n_probes]
            keys = np.take_along_axis(keys, best, axis=1)
            costs = np.take_along_axis(costs, best, axis=1)
        return keys

    def _rotate(self, columns: np.ndarray, rotation_idx: int) -> np.ndarray:
        rotation_seed = mix64(np.array([self.seed << 32 | rotation_idx], np.uint64))
        random_bits = mix64(
            rotation_seed + np.arange(_SIGN_PASSES * len(columns), dtype=np.uint64)
        )
        for signs in (
            np.where(random_bits & 1, 1, -1)
            .astype(np.float32)
            .reshape(_SIGN_PASSES, -1, 1)
        ):
            columns = hadamard_transform(columns * signs)
        return columns


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Walsh-Hadamard transform to each column in O(n log n); n must be a power of two."""
    for _ in range(len(columns).bit_length() - 1):
        columns = np.concatenate(
            [columns[::2] + columns[1::2], columns[::2] - columns[1::2]]
        )
    return columns * len(columns) ** -0.5


def _padded_dimension(dim: int) -> int:
    return max(_MIN_DIMENSIONS, 1 << (dim - 1).bit_length())
