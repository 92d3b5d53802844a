"""Words of a text as 64-bit hashes, and helpers over hashed sequences."""

from __future__ import annotations

import numpy as np
from xxhash import xxh3_64_intdigest

_STEPS = np.random.default_rng(11).integers(1, 2**63, 16, dtype=np.uint64) | np.uint64(1)


def word_hashes(text: str, lower: bool = False) -> np.ndarray:
    """A hash per word; words are runs of anything but space, tab, line feed,
    vertical tab, form feed and carriage return. ``lower`` folds A-Z only."""
    data = text.encode("utf-8")
    words = (data.lower() if lower else data).split()
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def mixed(values: np.ndarray) -> np.ndarray:
    """The values with their bits well mixed, one to one."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash per run of ``size`` neighbours, in order; none if there are fewer."""
    count = len(hashes) - size + 1
    if count < 1:
        return np.zeros(0, np.uint64)
    total = np.zeros(count, np.uint64)
    for k in range(size):
        total += hashes[k : k + count] * _STEPS[k]
    return mixed(total)
