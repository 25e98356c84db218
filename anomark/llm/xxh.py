"""XXH64 of many byte ranges of one buffer at once."""

from __future__ import annotations

import numpy as np

from anomark.llm.text import low_bytes, words8

# The five primes of the published XXH64 algorithm.
P1, P2, P3, P4, P5 = (np.uint64(p) for p in (
    0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5))
# Ranges hashed together, so that the intermediate arrays stay in the CPU cache.
TOGETHER = 1 << 14


def _rotate(x: np.ndarray, n: int) -> np.ndarray:
    return (x << np.uint64(n)) | (x >> np.uint64(64 - n))


def _mix(acc: np.ndarray, lane: np.ndarray) -> np.ndarray:
    return _rotate(acc + lane * P2, 31) * P1


def _same_length(eight: np.ndarray, at: np.ndarray, size: int, seed: int) -> np.ndarray:
    """Hashes of the ranges of ``size`` bytes that start at ``at``."""
    zero, done = np.zeros(len(at), np.uint64), 0
    if size >= 32:
        first = np.uint64(seed)
        accs = [zero + s for s in (first + P1 + P2, first + P2, first, first - P1)]
        while done + 32 <= size:
            accs = [_mix(acc, eight[at + done + 8 * i]) for i, acc in enumerate(accs)]
            done += 32
        h = sum((_rotate(acc, n) for acc, n in zip(accs, (1, 7, 12, 18))), zero)
        for acc in accs:
            h = (h ^ _mix(zero, acc)) * P1 + P4
    else:
        h = zero + np.uint64(seed) + P5
    h = h + np.uint64(size)
    while done + 8 <= size:
        h = _rotate(h ^ _mix(zero, eight[at + done]), 27) * P1 + P4
        done += 8
    if done + 4 <= size:
        h = _rotate(h ^ (low_bytes(eight[at + done], 4) * P1), 23) * P2 + P3
        done += 4
    while done < size:
        h = _rotate(h ^ (low_bytes(eight[at + done], 1) * P5), 11) * P1
        done += 1
    h = (h ^ (h >> np.uint64(33))) * P2
    h = (h ^ (h >> np.uint64(29))) * P3
    return h ^ (h >> np.uint64(32))


def xxh64(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int = 42) -> np.ndarray:
    """XXH64 of ``data[starts[i]:ends[i]]`` for each i; ``data`` has eight bytes of padding."""
    out, eight = np.empty(len(starts), np.uint64), words8(data)
    with np.errstate(over="ignore"):
        sizes = ends - starts
        order = np.argsort(sizes, kind="stable")
        cuts = np.flatnonzero(np.diff(sizes[order])) + 1
        for same in np.split(order, cuts):
            for i in range(0, len(same), TOGETHER):
                rows = same[i:i + TOGETHER]
                out[rows] = _same_length(eight, starts[rows], int(sizes[rows[0]]), seed)
    return out
