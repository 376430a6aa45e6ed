"""Hashed byte n-grams of whole texts."""

from __future__ import annotations

import numpy as np

#: n-grams of two, three and four bytes share this many buckets.
BUCKETS = 1 << 16
_FACTORS = (0x9E3779B1, 0x85EBCA6B, 0xC2B2AE35)


def hashed_ngrams(texts: list[bytes | None]) -> list[np.ndarray]:
    """Per text, the bucket of every occurrence of an n-gram; none for a null or one-byte text."""
    data = np.frombuffer(b"\n".join(t or b"" for t in texts), np.uint8).astype(np.uint32)
    orders, value = [], data
    for n, factor in enumerate(_FACTORS, 2):
        value = value[: max(0, len(data) - n + 1)] * np.uint32(factor) + data[n - 1 :]
        mixed = value * np.uint32(0x27D4EB2F)
        orders.append((mixed >> np.uint32(16)).astype(np.uint16))
    out, at = [], 0
    for text in texts:
        end = at + len(text or b"")
        out.append(np.concatenate([o[at : max(at, end - n)] for n, o in enumerate(orders, 1)]))
        at = end + 1
    return out


def distinct(buckets: np.ndarray, seen: np.ndarray) -> np.ndarray:
    """The different bucket numbers, in order. ``seen``: a false flag for each bucket, left false."""
    seen[buckets] = True
    out = np.flatnonzero(seen)
    seen[out] = False
    return out
