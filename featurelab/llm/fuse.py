"""Static binary-fuse filters: which of many 64-bit keys may be in a fixed set.

A filter takes about nine bits per key, answers yes for every key of its set and for one in 256 of
the others. Each key owns three places in neighbouring segments of a byte table whose combination
gives the key's check byte. Places are assigned by peeling: keys that are alone in some place are
set aside, which frees others, and are then filled in the opposite order.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np

from featurelab.llm.text import mix


class FuseFilter(NamedTuple):
    seed: int
    segment: int
    table: np.ndarray


def _places(keys: np.ndarray, seed: int, segment: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    h = mix(keys + np.uint64(seed))
    first = (h >> np.uint64(32)) * np.uint64(size - 2 * segment) >> np.uint64(32)
    within = np.uint64(segment - 1)
    second = (first + np.uint64(segment)) ^ (h >> np.uint64(18) & within)
    third = (first + np.uint64(2 * segment)) ^ (h & within)
    return np.stack((first, second, third), axis=1).astype(np.int64), (mix(h) & np.uint64(255)).astype(np.uint8)


def build(keys: np.ndarray) -> FuseFilter:
    """A filter over distinct keys; an empty set gives a filter that holds nothing for certain."""
    n = len(keys)
    segment = 1 << max(2, int(math.log(max(n, 2)) / math.log(3.33) + 2.25))
    spread = max(1.125, 0.875 + 0.25 * math.log(1e6) / math.log(max(n, 2)))
    size = (max(1, math.ceil(n * spread / segment)) + 2) * segment
    seed = 0
    while True:
        places, check = _places(keys, seed, segment, size)
        count = np.bincount(places.ravel(), minlength=size)
        held = np.zeros(size, np.int64)
        for column in places.T:
            np.bitwise_xor.at(held, column, np.arange(n))
        peeled, alone, left = [], np.flatnonzero(count == 1), n
        while len(alone):
            key, at = np.unique(held[alone], return_index=True)
            peeled.append((key, alone[at]))
            left -= len(key)
            for column in places[key].T:
                np.subtract.at(count, column, 1)
                np.bitwise_xor.at(held, column, key)
            near = np.unique(places[key])
            alone = near[count[near] == 1]
        if not left:
            break
        seed += 1
    table = np.zeros(size, np.uint8)
    for key, own in reversed(peeled):
        table[own] = check[key] ^ np.bitwise_xor.reduce(table[places[key]], axis=1)
    return FuseFilter(seed, segment, table)


def may_hold(f: FuseFilter, keys: np.ndarray) -> np.ndarray:
    """For each key, whether it may be in the filter's set."""
    places, check = _places(keys, f.seed, f.segment, len(f.table))
    return np.bitwise_xor.reduce(f.table[places], axis=1) == check
