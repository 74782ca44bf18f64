"""Hashed character n-grams of a text."""

from __future__ import annotations

import numpy as np

SIZE = 3


def gram_buckets(text: str | None, bits: int, size: int = SIZE) -> np.ndarray:
    """Bucket, from 0 to 2^bits - 1, of every run of ``size`` UTF-8 bytes; shorter texts have none."""
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)
    n = len(data) - size + 1
    if n < 1:
        return np.zeros(0, np.int64)
    codes = np.zeros(n, np.uint32)
    for i in range(size):
        codes = codes << np.uint32(8) | data[i : i + n]
    return (codes * np.uint32(2654435769) >> np.uint32(32 - bits)).astype(np.int64)
