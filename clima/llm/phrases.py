"""Cutting text into phrases at rolling-hash triggers, for finding repeated strings of a fixed length."""

from __future__ import annotations

import numpy as np

#: Length of the string whose rolling hash can be a trigger, in bytes.
TRIGGER = 24
BASE = 0x9E3779B97F4A7C15 | 1
#: A random number for each byte value.
BYTES = np.random.default_rng(2024).integers(0, 1 << 64, 256, np.uint64)
PLACE = 24  # low bits of an order key that hold the position


def _power(n: int) -> np.uint64:
    return np.uint64(pow(BASE, n, 1 << 64))


def rolling(line: np.ndarray, length: int) -> np.ndarray:
    """Hash of every string of ``length`` bytes, by doubling."""
    level, size, whole, done = BYTES[line], 1, None, 0
    while True:
        if length & size:
            if whole is None:
                whole, done = level, size
            else:
                n = len(line) - done - size + 1
                whole = whole[:n] * _power(size) + level[done:done + n]
                done += size
        size *= 2
        if size > length:
            return whole
        n = len(level) - size // 2
        level = level[:n] * _power(size // 2) + level[size // 2:size // 2 + n]


def mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def phrases(line: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The trigger of each stretch of windows: (trigger position, first window, end of windows).

    Every string of ``window`` bytes belongs to the trigger with the least hash inside it (the first, on a tie), so
    equal strings belong to equal triggers at equal distances, wherever they stand.
    """
    order = mix(rolling(line, TRIGGER))
    span = window - TRIGGER + 1
    order = (order >> np.uint64(PLACE) << np.uint64(PLACE)) | np.arange(len(order), dtype=np.uint64)
    least, size = order, 1
    while 2 * size <= span:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    if size < span:
        least = np.minimum(least[:len(least) - (span - size)], least[span - size:])
    at = (least & np.uint64((1 << PLACE) - 1)).astype(np.int64)
    first = np.flatnonzero(np.r_[True, at[1:] != at[:-1]])
    return at[first], first, np.r_[first[1:], len(at)]
