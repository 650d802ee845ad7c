"""Shifted Hilbert curves over random projections of vectors."""

from dataclasses import dataclass

import numpy as np

from starcast.llm.vectors import normalise_rows

CURVE_DIMENSIONS = 12
BITS_PER_DIMENSION = 5
MAX_SHIFT = 0.5


@dataclass(frozen=True)
class Curves:
    """A set of Hilbert curves, each with its own random projection and shifted grid.

    Indexed vectors are scaled into the unit ball and lifted onto the unit sphere with an extra
    dimension; queries are normalised to unit length. This reduces maximum inner product search to
    nearest neighbour search (Neyshabur and Srebro, 2015).
    """

    longest: float
    projection: np.ndarray
    centre: np.ndarray
    spread: np.ndarray
    shift: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, num_curves: int, seed: int) -> "Curves":
        """Generate `num_curves` random curves, with axes scaled to spread the sample uniformly."""
        rng = np.random.default_rng(seed)
        lifted_dim = sample.shape[1] + 1
        bases = np.linalg.qr(
            rng.normal(
                size=(num_curves, max(lifted_dim, CURVE_DIMENSIONS), CURVE_DIMENSIONS)
            )
        )[0]
        projection = np.hstack(list(bases))[:lifted_dim]
        max_norm = float(np.linalg.norm(sample, axis=1).max())
        projected = _lift_to_unit_sphere(sample, max_norm) @ projection
        shift = rng.uniform(0, MAX_SHIFT, num_curves * CURVE_DIMENSIONS)
        return cls(
            max_norm, projection, projected.mean(0), projected.std(0) + 1e-12, shift
        )

    def keys(self, vectors: np.ndarray, is_query: np.ndarray) -> np.ndarray:
        """Return the Hilbert index of each vector (rows) on each curve (columns)."""
        points = _lift_to_unit_sphere(vectors, self.longest)
        points[is_query] = np.pad(normalise_rows(vectors[is_query]), ((0, 0), (0, 1)))
        # Approximate the normal CDF so that points are evenly distributed across grid cells.
        quantiles = (
            1 + np.tanh(0.85 * (points @ self.projection - self.centre) / self.spread)
        ) / 2
        cells = (
            (quantiles + self.shift) / (1 + MAX_SHIFT) * 2**BITS_PER_DIMENSION
        ).astype(np.int64)
        return hilbert_index(
            cells.reshape(-1, CURVE_DIMENSIONS), BITS_PER_DIMENSION
        ).reshape(len(vectors), -1)


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index for each row of grid coordinates (Skilling, 2004)."""
    axes = cells.T.copy()
    bit_masks = [1 << bit for bit in range(bits - 1, 0, -1)]
    for mask in bit_masks:
        for axis in axes:
            is_bit_set = axis & mask != 0
            swap_bits = np.where(is_bit_set, 0, (axes[0] ^ axis) & (mask - 1))
            axes[0] ^= np.where(is_bit_set, mask - 1, swap_bits)
            axis ^= swap_bits
    axes = np.bitwise_xor.accumulate(axes)
    last_axis = axes[-1].copy()
    for mask in bit_masks:
        axes ^= np.where(last_axis & mask != 0, mask - 1, 0)
    index = np.zeros(len(cells), np.int64)
    for bit in reversed(range(bits)):
        for axis in axes:
            index = index << 1 | axis >> bit & 1
    return index


def _lift_to_unit_sphere(vectors: np.ndarray, max_norm: float) -> np.ndarray:
    scaled_norms = np.minimum(
        np.linalg.norm(vectors, axis=1, keepdims=True) / max_norm, 1
    )
    return np.hstack(
        [normalise_rows(vectors) * scaled_norms, np.sqrt(1 - scaled_norms**2)]
    )
