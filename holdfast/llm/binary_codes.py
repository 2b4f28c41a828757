"""Binary quantisation of randomly rotated vectors (Gao and Long, "RaBitQ", 2024).

A unit vector's code is the sign bits of its rotated components. Its correction factor is the cosine
between the vector and that hypercube vertex. Dividing by the factor makes the code's inner product
with any other unit vector an unbiased estimate of the true inner product, with a known error bound.
"""

import math

import numpy as np

_ROUNDING = 1e-4


def rescale_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the vectors scaled by powers of two, and their norms.

    The scaling is exact and prevents overflow when the components are squared.
    """
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors, np.linalg.norm(vectors, axis=1)


class Quantiser:
    """Encodes vectors of any dimension. The seed determines the rotation for each dimension."""

    def __init__(self, seed: int) -> None:
        self._seed = seed
        self._rotation = np.zeros((0, 0))

    def rotate(self, vectors: np.ndarray) -> np.ndarray:
        """Normalise and rotate the vectors, rounding the dimension up to a multiple of 64."""
        dimension = vectors.shape[1]
        if len(self._rotation) != dimension:
            shape = (-(-dimension // 64) * 64, dimension)
            q, r = np.linalg.qr(np.random.default_rng(self._seed).normal(size=shape))
            self._rotation = (q * np.sign(np.diag(r))).T
        vectors, norms = rescale_vectors(vectors)
        return ((vectors / norms[:, None]) @ self._rotation).astype(np.float32)

    def encode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's bit-packed code and its correction factor."""
        rotated = self.rotate(vectors)
        factors = np.abs(rotated).sum(axis=1) / math.sqrt(rotated.shape[1])
        return np.packbits(rotated > 0, axis=1), factors

    def estimate(
        self, codes: np.ndarray, factors: np.ndarray, queries: np.ndarray
    ) -> np.ndarray:
        """Estimate the cosine similarity of each encoded vector (row) to each query (column)."""
        signs = np.unpackbits(codes, axis=1).astype(np.float32) * 2 - 1
        return (signs / (factors[:, None] * math.sqrt(signs.shape[1]))) @ self.rotate(
            queries
        ).T


def estimate_lower_bound(
    cosine: float, factors: np.ndarray, num_bits: int, miss_rate: float
) -> np.ndarray:
    """Return the estimate's lower confidence bound for pairs with at least this positive cosine."""
    error_scale = math.sqrt(-2 * math.log(miss_rate) * (1 - cosine**2) / (num_bits - 1))
    return cosine - error_scale * np.sqrt(np.maximum(1 / factors**2 - 1, 0)) - _ROUNDING
