"""Vectorised 64-bit codes of words and word runs, for use inside tasks.

A word is a maximal run of bytes other than space and ``\\t \\n \\v \\f \\r``.
All words of a text are hashed with a handful of numpy passes instead of one
Python call per word.  Codes depend on the bytes only, so every executor
computes the same ones.
"""

from __future__ import annotations

from functools import cache

import numpy as np

LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
BLANKS = b" \t\n\v\f\r"
_BLOCK = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_U = np.uint64


def mix(x: np.ndarray) -> np.ndarray:
    """A fixed bijection that spreads every input bit over the 64 output bits."""
    x = x ^ (x >> _U(30))
    x = x * _U(0xBF58476D1CE4E5B9)
    x = x ^ (x >> _U(27))
    x = x * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


@cache
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The first powers of an odd base modulo 2**64, and their inverses."""
    steps = np.full((2, size + 1), [[_BASE], [pow(_BASE, -1, 1 << 64)]], _U)
    steps[:, 0] = 1
    powers, inverses = np.cumprod(steps, axis=1, dtype=_U)
    return powers, inverses


def span_codes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The code of each span ``values[start:end]``; equal spans have equal codes."""
    size = _BLOCK
    while size < len(values):
        size *= 2
    powers, inverses = _powers(size)
    sums = np.zeros(len(values) + 1, _U)
    np.cumsum((values + _U(1)) * powers[: len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverses[starts])


def is_blank(data: np.ndarray) -> np.ndarray:
    return (data == 32) | (data - np.uint8(9) < 5)


def _block_codes(data: bytes) -> np.ndarray:
    data = np.frombuffer(data, np.uint8)
    gaps = np.ones(len(data) + 2, bool)
    gaps[1:-1] = is_blank(data)
    edges = np.flatnonzero(gaps[1:] != gaps[:-1])
    return span_codes(data.astype(_U), edges[::2], edges[1::2])


def blocks(data: bytes, size: int = _BLOCK):
    """Cut ``data`` at blanks into parts of about ``size`` bytes, whole words each."""
    at = 0
    while len(data) - at > size:
        end = max(data.rfind(b, at, at + size) for b in (b" ", b"\n")) + 1
        if end <= at:
            ends = [e for e in (data.find(b, at + size) for b in (b" ", b"\n")) if e >= 0]
            end = min(ends, default=len(data) - 1) + 1
        yield data[at:end]
        at = end
    yield data[at:]


def word_codes(text: bytes | None, lower: bool = True) -> np.ndarray:
    """The codes of a UTF-8 text's words, in order; A-Z count as a-z when ``lower``."""
    if not text:
        return np.empty(0, _U)
    if lower:
        text = text.translate(LOWER)
    parts = [_block_codes(part) for part in blocks(text)]
    return parts[0] if len(parts) == 1 else np.concatenate(parts)


def run_codes(words: np.ndarray, length: int) -> np.ndarray:
    """The code of every run of ``length`` consecutive words (none if there are fewer)."""
    if len(words) < length:
        return np.empty(0, _U)
    starts = np.arange(len(words) - length + 1)
    return span_codes(words, starts, starts + length)


def shingle_set(words: np.ndarray, length: int) -> np.ndarray:
    """The sorted distinct runs of ``length`` words; a shorter text is one run."""
    if not len(words):
        return words
    return np.unique(run_codes(words, min(length, len(words))))
