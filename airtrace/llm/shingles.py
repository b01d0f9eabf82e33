"""Hashes of word shingles for many texts at once."""

from __future__ import annotations

import numpy as np

BASE = 0x9E3779B97F4A7C15 | 1
M1, M2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    x = (x ^ (x >> np.uint64(30))) * M1
    x = (x ^ (x >> np.uint64(27))) * M2
    return x ^ (x >> np.uint64(31))


def word_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of every run of bytes above the space; A-Z count as lower case."""
    inside = np.concatenate([[False], data > 32, [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return starts, np.zeros(0, np.uint64)
    # Words are cut into 8-byte parts, so that long words cost no more per byte.
    parts = -(-(ends - starts) // 8)
    word = np.repeat(np.arange(len(starts)), parts)
    first = np.cumsum(parts) - parts
    at = starts[word] + 8 * (np.arange(len(word)) - first[word])
    padded = np.concatenate([LOWER[data], np.zeros(8, np.uint8)])
    value = np.zeros(len(at), np.uint64)
    left = ends[word] - at
    for i in range(8):
        value |= np.where(left > i, padded[at + i], 0).astype(np.uint64) << np.uint64(8 * i)
    value = mix(value + (np.arange(len(word)) - first[word]).astype(np.uint64) * np.uint64(BASE))
    return starts, mix(np.add.reduceat(value, first) + (ends - starts).astype(np.uint64))


def shingles(texts: list[str], words: int = 5) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text: index of the text, hash and how often it occurs.

    Sorted by text and hash. A text of fewer words is one shingle of all of them;
    a text without words has none.
    """
    coded = [t.encode() + b"\n" for t in texts]
    bounds = np.cumsum([len(c) for c in coded])
    starts, h = word_hashes(np.frombuffer(b"".join(coded), np.uint8))
    owner = np.searchsorted(bounds, starts, "right")
    n = np.bincount(owner, minlength=len(texts))
    short = np.flatnonzero((n > 0) & (n < words))
    value, same = np.zeros(max(0, len(h) - words + 1), np.uint64), np.ones(max(0, len(h) - words + 1), bool)
    for i in range(words if len(value) else 0):
        value = mix(value + h[i:i + len(value)])
    if len(value):
        same = owner[:len(value)] == owner[words - 1:]
    first = np.searchsorted(owner, short)
    few = np.zeros(len(short), np.uint64)
    for i in range(words - 1):
        has = n[short] > i
        few[has] = mix(few[has] + h[first[has] + i])
    owner = np.concatenate([owner[:len(value)][same], short])
    value = np.concatenate([value[same], few])
    order = np.lexsort((value, owner))
    owner, value = owner[order], value[order]
    new = np.flatnonzero(np.concatenate([[True], (owner[1:] != owner[:-1]) | (value[1:] != value[:-1])])[:len(owner)])
    return owner[new], value[new], np.diff(np.concatenate([new, [len(owner)]]))
