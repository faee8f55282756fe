"""Helpers for text as NumPy arrays, shared by the operators that work on whole Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np


def slices(texts: list[str], limit: int = 1 << 20) -> Iterator[tuple[int, int]]:
    """Index ranges of ``texts`` holding about ``limit`` characters each; one longer text stands alone."""
    start = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > limit:
            yield start, i
            start, size = i, 0
        size += len(text)
    if start < len(texts):
        yield start, len(texts)


def code_points(text: str) -> np.ndarray:
    """The code points of ``text``; lone surrogates count as themselves."""
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def scramble(x: np.ndarray) -> np.ndarray:
    """Mix 64-bit keys so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def unscramble(x: np.ndarray) -> np.ndarray:
    """What :func:`scramble` was given."""
    inverse = np.uint64(pow(0xD6E8FEB86659FD93, -1, 1 << 64))
    x = (x ^ (x >> np.uint64(32))) * inverse
    x = (x ^ (x >> np.uint64(32))) * inverse
    return x ^ (x >> np.uint64(32))
