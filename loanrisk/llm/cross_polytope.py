"""Cross-polytope LSH for cosine similarity (Andoni, Indyk, Laarhoven, Razenshteyn and Schmidt, 2015)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from loanrisk.llm.arrays import generate_odd_multipliers, hash_rows

_MIN_DIMENSION = 64
_TRANSFORMS_PER_ROTATION = 3


@dataclass(frozen=True)
class CrossPolytopeLSH:
    """Multi-probe LSH that hashes a vector to its nearest signed axis after a pseudorandom rotation.

    Each table combines several hashes into a bucket key. A vector probes its own bucket and the most likely
    alternatives, found by switching the hashes with the smallest margins to their second-nearest axis. With the
    defaults, the false negative rate at cosine similarity 0.98 is below 1 in 10,000. Each additional hash per table
    reduces random collisions by a factor of twice the dimension.
    """

    n_tables: int = 12
    hashes_per_table: int = 4
    n_probes: int = 4

    def __post_init__(self) -> None:
        if not (
            self.n_tables > 0 and 0 < self.n_probes <= 2**self.hashes_per_table > 1
        ):
            raise ValueError(
                f"there must be tables, hashes and at most 2 ** hashes_per_table probes: {self}"
            )

    @property
    def n_keys(self) -> int:
        return self.n_tables * self.n_probes

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """Return the bucket keys to probe across all tables for each row of ``vectors``."""
        rotated = self._rotated(vectors)
        signed_axes, magnitudes = [], []
        for _ in range(2):
            axes = np.abs(rotated).argmax(axis=0)[None]
            values = np.take_along_axis(rotated, axes, 0)[0]
            np.put_along_axis(rotated, axes, 0, 0)
            signed_axes.append(2 * axes[0] + (values < 0))
            magnitudes.append(np.abs(values))

        probe_masks = (
            np.arange(2**self.hashes_per_table)[:, None]
            >> np.arange(self.hashes_per_table)
        ) & 1
        costs = (magnitudes[0] - magnitudes[1]) ** 2 @ probe_masks.T
        best_probes = np.moveaxis(
            np.argsort(costs, kind="stable")[..., : self.n_probes], -1, 1
        )
        buckets = np.where(
            probe_masks[best_probes], signed_axes[1][:, None], signed_axes[0][:, None]
        )
        return hash_rows(buckets).reshape(len(vectors), self.n_keys)

    def _rotated(self, vectors: np.ndarray) -> np.ndarray:
        """Rotate vectors with repeated rounds of random sign flips and Hadamard transforms.

        The result has shape ``(padded_dim, n_vectors, n_tables, hashes_per_table)``.
        """
        n_vectors, input_dim = vectors.shape
        padded_dim = max(_MIN_DIMENSION, 1 << (input_dim - 1).bit_length())
        shape = (
            _TRANSFORMS_PER_ROTATION,
            padded_dim,
            1,
            self.n_tables,
            self.hashes_per_table,
        )
        all_signs = (
            np.where(generate_odd_multipliers(0, np.prod(shape)) >> 63, -1, 1)
            .astype(np.float32)
            .reshape(shape)
        )
        rotated = np.zeros((padded_dim, n_vectors, 1, 1), np.float32)
        rotated[:input_dim, :, 0, 0] = vectors.T
        for signs in all_signs:
            rotated = hadamard_transform(rotated * signs)
        return rotated


def hadamard_transform(values: np.ndarray) -> np.ndarray:
    """Apply the unnormalized fast Walsh-Hadamard transform along axis 0, whose length must be a power of two."""
    result, n_blocks = values.copy(), 1
    while n_blocks < len(values):
        halves = result.reshape(n_blocks, 2, -1)
        difference = halves[:, 0] - halves[:, 1]
        halves[:, 0] += halves[:, 1]
        halves[:, 1] = difference
        n_blocks *= 2
    return result
