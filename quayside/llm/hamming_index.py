"""A hierarchical index over 64-bit codes in Gray order, for finding codes that differ in few bits.

Codes that follow each other in Gray order share most bits. Every node of the index
holds the bits that all codes below it share and that no node above it holds, so a
search adds up the differing bits on its way down and drops a whole group as soon
as they exceed the limit.
"""

from __future__ import annotations

import numpy as np

FANOUT = 16
PAIRS_AT_ONCE = 2_000_000


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Position of each code in the Gray sequence."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def _levels(codes: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """``(own bits, their values)`` of the nodes of each level, the codes themselves first."""
    shared, value, levels = np.full(len(codes), ~np.uint64(0)), codes, []
    while len(codes) > FANOUT and len(value) > FANOUT:
        starts = np.arange(0, len(value), FANOUT)
        ones = np.bitwise_and.reduceat(value & shared, starts)
        zeros = np.bitwise_and.reduceat(~value & shared, starts)
        above = ones | zeros
        levels.append((shared & ~np.repeat(above, FANOUT)[: len(value)], value))
        shared, value = above, ones
    return [*levels, (shared, value)]


def _merge(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give linked codes, and all that carry their labels, the smallest label among them."""
    while True:
        low = np.minimum(labels[a], labels[b])
        before = labels.copy()
        np.minimum.at(labels, before[a], low)
        np.minimum.at(labels, before[b], low)
        while not np.array_equal(labels, up := labels[labels]):
            labels[:] = up
        if np.array_equal(labels, before):
            return


def linked_groups(codes: np.ndarray, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """``(code, its group's first code)`` for all codes linked, directly or not, by at most ``max_distance`` bits.

    Codes alone in their group are left out. A search skips the groups of codes that
    already belong with the one sought, so dense groups don't cost all their pairs.
    """
    codes = codes[np.argsort(gray_rank(codes))]
    levels, labels = _levels(codes), np.arange(len(codes))
    at, step = 0, max(1, PAIRS_AT_ONCE // len(codes))
    while at < len(codes):
        query = np.arange(at, min(at + step, len(codes)))
        bounds = [(labels, labels)]
        for _ in levels[1:]:
            starts = np.arange(0, len(bounds[-1][0]), FANOUT)
            bounds.append((np.minimum.reduceat(bounds[-1][0], starts), np.maximum.reduceat(bounds[-1][1], starts)))
        node = np.tile(np.arange(len(levels[-1][0])), len(query))
        query = np.repeat(query, len(levels[-1][0]))
        bits = np.zeros(len(query), np.uint8)
        for depth in range(len(levels) - 1, -1, -1):
            (own, value), (low, high) = levels[depth], bounds[depth]
            bits = bits + np.bitwise_count((codes[query] ^ value[node]) & own[node])
            keep = (bits <= max_distance) & ~((low[node] == high[node]) & (low[node] == labels[query]))
            query, node, bits = query[keep], node[keep], bits[keep]
            if depth:
                below = (node[:, None] * FANOUT + np.arange(FANOUT)).ravel()
                query, bits = np.repeat(query, FANOUT), np.repeat(bits, FANOUT)
                there = below < len(levels[depth - 1][0])
                query, node, bits = query[there], below[there], bits[there]
        if len(query):
            _merge(labels, query, node)
        at += step
    linked = labels != np.arange(len(codes))
    return codes[linked], codes[labels[linked]]
