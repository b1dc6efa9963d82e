"""Binary quantization of unit vectors for unbiased inner product estimation.

Follows Gao and Long, "RaBitQ" (SIGMOD 2024). A vector is randomly rotated and only its signs are
kept, along with a correction factor: its inner product with that code. Dividing the code by the
factor gives the vector plus an orthogonal, isotropic error. Each vector gets two codes under
independent rotations. An estimate pairs the first code of one vector with the second code of the
other, so it stays unbiased without needing either original vector.
"""

import numpy as np

_MIN_BITS = 128


class Codec:
    """Binary quantizer with two random rotations for vectors of a fixed dimension."""

    def __init__(self, dimensions: int, seed: int):
        self._dimensions = dimensions
        self._bits = max(_MIN_BITS, -(-dimensions // 64) * 64)
        samples = np.random.default_rng([seed, dimensions]).normal(
            size=(2, self._bits, dimensions)
        )
        self._rotations = np.linalg.qr(samples).Q.astype(np.float32)

    def encode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return both bit-packed codes and their correction factors, one row per unit vector."""
        rotated = np.stack(
            [vectors @ rotation.T for rotation in self._rotations], axis=1
        )
        factors = np.abs(rotated).sum(axis=2) / self._bits**0.5
        return np.packbits(rotated > 0, axis=2).reshape(
            len(vectors), -1
        ), factors.astype(np.float32)

    def estimates(self, codes: np.ndarray, factors: np.ndarray) -> np.ndarray:
        """Estimate the pairwise inner products of the encoded vectors."""
        signs = (
            np.unpackbits(codes, axis=1).reshape(len(codes), 2, -1).astype(np.float32)
            * 2
            - 1
        )
        signs /= factors[:, :, None] * self._bits**0.5
        first, second = (signs[:, i] @ self._rotations[i] for i in range(2))
        return first @ second.T

    def deviations(self, factors: np.ndarray, inner_product: float) -> np.ndarray:
        """Return the standard deviations of ``estimates``, assuming a true ``inner_product``."""
        first_var, second_var = (np.maximum(factors**-2 - 1, 0) / (self._bits - 1)).T
        linear_var = np.add.outer(first_var, second_var) * (1 - inner_product**2)
        return np.sqrt(
            linear_var + np.outer(first_var, second_var) * (self._dimensions - 1)
        )
