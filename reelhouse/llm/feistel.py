"""A keyed permutation of ``range(size)`` using a Feistel network with cycle-walking instead of a lookup table."""

from __future__ import annotations

import hashlib

import numpy as np

from reelhouse.llm.texts import fibonacci_hash


class Permutation:
    """A pseudorandom permutation that any task can apply or invert given only ``size`` and ``key``.

    Eight Feistel rounds permute a domain rounded up to a power of four. Out-of-range results are permuted again
    until they are in range, which takes fewer than four iterations on average and keeps the mapping bijective.
    """

    def __init__(self, size: int, key: str):
        self.size = size
        self._half_bits = np.uint64(max(((size - 1).bit_length() + 1) // 2, 1))
        self._round_keys = np.frombuffer(hashlib.sha512(key.encode()).digest(), "<u8")

    def _network(self, values: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        mask = (np.uint64(1) << self._half_bits) - np.uint64(1)
        left = values >> self._half_bits
        right = values & mask
        for round_key in round_keys:
            left, right = right, left ^ (
                fibonacci_hash(fibonacci_hash(right ^ round_key)) & mask
            )
        return (right << self._half_bits) | left

    def _walk(self, indices: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        values = np.array(indices).astype(np.uint64)
        if (values >= self.size).any():
            raise ValueError(f"Only numbers from 0 to {self.size - 1} can be permuted")
        pending = np.arange(len(values))
        while len(pending):
            values[pending] = self._network(values[pending], round_keys)
            pending = pending[values[pending] >= self.size]
        return values.astype(np.int64)

    def forward(self, indices: np.ndarray) -> np.ndarray:
        return self._walk(indices, self._round_keys)

    def backward(self, indices: np.ndarray) -> np.ndarray:
        return self._walk(indices, self._round_keys[::-1])
