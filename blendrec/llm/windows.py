"""Fingerprints of long windows in sequences of bytes or words, and the anchors they share.

An anchor is the least of the hashes of the short grams inside a window, so
equal windows have equal anchors at equal places. Neighbouring windows mostly
share an anchor and form a run, which is compared as one piece.
"""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_MIX = np.uint64(0xFF51AFD7ED558CCD)
#: A random-looking number for each byte.
BYTE_VALUES = np.random.Generator(np.random.PCG64(20)).integers(1, 1 << 63, 256, np.uint64)
#: Bits of an anchor's hash that are compared when the least is sought; the rest holds its place.
_PLACE_BITS = np.uint64(28)
_POWERS: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """base**0, base**1, ... modulo 2**64."""
    known = _POWERS.get(base)
    if known is None or len(known) < n:
        steps = np.full(max(n, 1 << 20), base, np.uint64)
        steps[0] = 1
        known = _POWERS[base] = np.cumprod(steps)
    return known[:n]


class Hasher:
    """Hashes any span of a sequence of 64-bit values from their running sum."""

    def __init__(self, values: np.ndarray):
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * powers(_BASE, len(values)), out=self.sums[1:])
        self.inverse = powers(_INVERSE, len(values) + 1)

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.sums[ends] - self.sums[starts]) * self.inverse[starts])

    def every(self, length: int) -> np.ndarray:
        """Hashes of all spans of one length, by their start."""
        n = max(0, len(self.sums) - length)
        return mixed((self.sums[length:] - self.sums[:n]) * self.inverse[:n])


def mixed(value: np.ndarray) -> np.ndarray:
    value = value ^ (value >> np.uint64(32))
    value *= _MIX
    value ^= value >> np.uint64(29)
    return value


def least_of(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` values in a row."""
    have, out = 1, values
    while have < width:
        step = min(have, width - have)
        out = np.minimum(out[: len(out) - step], out[step:])
        have += step
    return out


def word_spans(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends, in bytes, of the words between ASCII white space."""
    data = np.frombuffer(text, np.uint8)
    edge = np.ones(len(data) + 2, bool)
    np.logical_or(data == 32, (data - np.uint8(9)) < 5, out=edge[1:-1])
    turns = np.flatnonzero(edge[1:] != edge[:-1])
    return turns[::2], turns[1::2]


#: Windows in a run, at most: their number is stored in eight bits.
MOST_IN_RUN = 255


def runs(values: np.ndarray, bounds: np.ndarray, window: int, gram: int) -> tuple[np.ndarray, ...]:
    """All windows of several sequences laid end to end, grouped by anchor.

    ``bounds`` has the sequences' limits. Returns for each run of windows its
    anchor's hash, a hash of everything it covers, the first window's place
    and the number of windows. No window reaches over a limit.
    """
    n = len(values) - window + 1
    if n <= 0:
        return tuple(np.zeros(0, t) for t in (np.uint64, np.uint64, np.int64, np.int64))
    hasher = Hasher(values)
    grams = hasher.every(gram)
    low = (np.uint64(1) << _PLACE_BITS) - np.uint64(1)
    anchor = (least_of((grams & ~low) | np.arange(len(grams), dtype=np.uint64), window - gram + 1) & low).astype(np.int64)
    inside = np.ones(n + 1, bool)
    for end in bounds[1:]:
        inside[max(0, end - window + 1) : end] = False
    inside[n] = False
    new = inside[:n].copy()
    # Long runs are split at distances from the anchor, so equal texts are split alike.
    part = (anchor - np.arange(n)) // MOST_IN_RUN
    new[1:] &= (anchor[1:] != anchor[:-1]) | (part[1:] != part[:-1]) | ~inside[: n - 1]
    first = np.flatnonzero(new)
    stop = np.concatenate([new[1:], [True]]) | ~inside[1:]
    last = np.flatnonzero(stop & inside[:n])
    place = anchor[first]
    content = hasher.spans(first, last + window)
    # The anchor's place in the run tells apart equal texts that were grouped differently.
    return grams[place], content + (place - first).astype(np.uint64) * _MIX, first, last - first + 1


def covered_units(starts: np.ndarray, lengths: np.ndarray, total: int) -> np.ndarray:
    """A flag for each of ``total`` units: is it inside any span?"""
    edges = np.zeros(total + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, np.minimum(starts + lengths, total), -1)
    return np.cumsum(edges[:-1]) > 0
