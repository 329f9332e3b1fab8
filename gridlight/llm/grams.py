"""Hashed byte n-grams of texts, and the sparse rows that linear models are fitted on."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

# Bytes of one text hashed at a time; longer texts are hashed in pieces that
# overlap by the longest n-gram, so memory stays bounded.
PIECE_BYTES = 1 << 20


def hashed(data: np.ndarray, size: int, bits: int) -> np.ndarray:
    """Hash of every run of ``size`` bytes in ``data`` to ``bits`` bits."""
    n = len(data) - size + 1
    if n <= 0:
        return np.empty(0, np.uint32)
    h = np.full(n, (size * 0x9E3779B1) & 0xFFFFFFFF, np.uint32)
    for k in range(size):
        h *= np.uint32(0x01000193)
        h += data[k : k + n]
    h ^= h >> np.uint32(15)
    h *= np.uint32(0x85EBCA6B)
    return h >> np.uint32(32 - bits)


def gram_hashes(text: bytes, sizes: tuple[int, ...], bits: int) -> Iterator[np.ndarray]:
    """Hashes of all n-grams of a text, one array per n-gram size and piece."""
    data = np.frombuffer(text, np.uint8)
    for start in range(0, max(1, len(data)), PIECE_BYTES):
        for size in sizes:
            yield hashed(data[start : start + PIECE_BYTES + size - 1], size, bits)


def gram_set(text: bytes, sizes: tuple[int, ...], bits: int) -> np.ndarray:
    """Ids of the hashed n-grams that occur in a text, in ascending order."""
    seen = np.zeros(1 << bits, bool)
    for h in gram_hashes(text, sizes, bits):
        seen[h] = True
    return np.flatnonzero(seen)


def gram_counts(text: bytes, sizes: tuple[int, ...], bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids of the hashed n-grams that occur in a text, ascending, and how often each does."""
    counts = np.zeros(1 << bits, np.int32)
    for h in gram_hashes(text, sizes, bits):
        if len(h) < len(counts) // 8:
            ids, n = np.unique(h, return_counts=True)
            counts[ids] += n.astype(np.int32)
        else:
            counts += np.bincount(h, minlength=1 << bits).astype(np.int32)
    ids = np.flatnonzero(counts)
    return ids, counts[ids]


@dataclass
class SparseRows:
    """Rows of (feature, value) pairs laid end to end; row i is ``starts[i]:starts[i + 1]``."""

    starts: np.ndarray
    features: np.ndarray
    values: np.ndarray

    @staticmethod
    def stack(rows: list[tuple[np.ndarray, np.ndarray]]) -> SparseRows:
        starts = np.concatenate([[0], np.cumsum([len(f) for f, _ in rows])]).astype(np.int64)
        join = lambda parts, kind: np.concatenate(parts).astype(kind) if parts else np.empty(0, kind)
        return SparseRows(starts, join([f for f, _ in rows], np.int64), join([v for _, v in rows], np.float32))

    def __len__(self) -> int:
        return len(self.starts) - 1

    def row(self, i: int) -> tuple[np.ndarray, np.ndarray]:
        at = slice(self.starts[i], self.starts[i + 1])
        return self.features[at], self.values[at]


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-np.clip(x, -40, 40)))
