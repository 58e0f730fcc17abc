"""Numpy hashes of words and word shingles, equal on every machine and in every run."""

from __future__ import annotations

import hashlib
import re

import numpy as np

WORD = re.compile(r"\w+")

_BYTE_BASE = np.uint64(0x9E3779B97F4A7C15)
_WORD_BASE = np.uint64(0xD6E8FEB86659FD93)


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


# A byte's weight depends on its place in the word, modulo the table's length.
_BYTE_POWERS = _powers(_BYTE_BASE, 4096)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (the SplitMix64 finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def normal_words(text: str | None) -> bytes:
    """The lower-case words of a text, joined by single spaces, as UTF-8; null gives none."""
    return " ".join(WORD.findall((text or "").lower())).encode("utf-8", "replace")


def places_in(starts: np.ndarray, length: int) -> np.ndarray:
    """For every byte, its distance from the start of its segment; ``starts`` begins with 0."""
    sizes = np.diff(np.append(starts, length))
    return np.arange(length) - np.repeat(starts, sizes)


def segment_hashes(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """One 64-bit hash for each segment of ``data``; each runs to the next start."""
    if not len(data):
        return np.zeros(0, np.uint64)
    terms = (data.astype(np.uint64) + np.uint64(1)) * _BYTE_POWERS[places_in(starts, len(data)) & 4095]
    return mix(np.add.reduceat(terms, starts) + np.diff(np.append(starts, len(data))).astype(np.uint64))


def word_starts(words: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of the output of :func:`normal_words`, and where each word starts."""
    data = np.frombuffer(words, dtype=np.uint8)
    if not len(data):
        return data, np.zeros(0, np.int64)
    return data, np.append(0, np.flatnonzero(data == 32) + 1)


def word_hashes(words: bytes) -> np.ndarray:
    """One hash per word of the output of :func:`normal_words`, in order."""
    data, starts = word_starts(words)
    # Each word is hashed with the space after it, the last one too.
    return segment_hashes(np.append(data, np.uint8(32)), starts) if len(data) else np.zeros(0, np.uint64)


def shingle_hashes(words: bytes, size: int = 5) -> np.ndarray:
    """One hash per run of ``size`` words; a shorter text is one shingle, no words give none."""
    w = word_hashes(words)
    size = min(size, len(w))
    if not size:
        return w
    total = np.zeros(len(w) - size + 1, np.uint64)
    for i, power in enumerate(_powers(_WORD_BASE, size)):
        total += w[i:len(w) - size + 1 + i] * power
    return mix(total + np.uint64(size))


def digest(data: bytes) -> bytes:
    """A 128-bit digest; equal digests stand for equal contents."""
    return hashlib.blake2b(data, digest_size=16).digest()
