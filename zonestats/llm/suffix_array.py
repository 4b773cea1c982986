"""Suffix arrays by induced sorting, one bucket of equal first bytes at a time.

The sorting passes are the usual ones, but all suffixes that a bucket passes on
are moved together by numpy instead of one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np


def _smaller_than_next(text: np.ndarray) -> np.ndarray:
    """For each position whether its suffix sorts before the next one; the last does not."""
    n = len(text)
    ends = np.flatnonzero(np.append(text[1:] != text[:-1], True))  # last position of each run
    rises = np.zeros(len(ends), bool)
    rises[:-1] = text[ends[:-1]] < text[ends[:-1] + 1]
    return np.repeat(rises, np.diff(ends, prepend=-1))[:n]


def _spread(queues: list[list[np.ndarray]], at: np.ndarray, first: np.ndarray) -> None:
    """Append positions to the buckets of their first bytes, keeping their order."""
    order = np.argsort(first, kind="stable")
    at, first = at[order], first[order]
    cuts = np.concatenate(([0], np.flatnonzero(first[1:] != first[:-1]) + 1, [len(first)]))
    for a, b in zip(cuts[:-1], cuts[1:], strict=True):
        queues[first[a]].append(at[a:b])


def _batches(queue: list[np.ndarray]) -> Iterator[np.ndarray]:
    """All that a bucket holds, then all that this has added to it, until nothing comes."""
    done = 0
    while done < len(queue):
        batch, done = np.concatenate(queue[done:]), len(queue)
        yield batch


def _induce(text: np.ndarray, small: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """All suffixes in order, given the leftmost-smaller ones in order.

    First each suffix passes on the one before it if that sorts later, from the
    lowest bucket up; then, from the highest bucket down, if it sorts earlier.
    """
    end = np.array([len(text) - 1])
    seeded: list[list[np.ndarray]] = [[] for _ in range(256)]
    if len(seeds):
        _spread(seeded, seeds, text[seeds])
    large: list[list[np.ndarray]] = [[] for _ in range(256)]
    large[text[-1]].append(end)  # the last suffix follows the end of the text, which sorts first
    for c in range(256):
        for part in _batches(large[c]):
            before = part - 1
            before = before[before >= 0]
            before = before[~small[before]]
            if len(before):
                _spread(large, before, text[before])
        for part in _batches(seeded[c]):
            before = part - 1
            before = before[before >= 0]
            _spread(large, before, text[before]) if len(before) else None
    ups: list[list[np.ndarray]] = [[] for _ in range(256)]
    for c in range(255, -1, -1):
        for part in _batches(ups[c]):
            before = part - 1
            before = before[before >= 0]
            before = before[small[before]]
            if len(before):
                _spread(ups, before, text[before])
        for part in _batches(large[c]):
            before = part[::-1] - 1
            before = before[before >= 0]
            before = before[small[before]]
            if len(before):
                _spread(ups, before, text[before])
    out = []
    for c in range(256):
        out += large[c]
        out += [part[::-1] for part in reversed(ups[c])]
    return np.concatenate(out)


def suffix_array(text: np.ndarray, depth: int | None = None) -> np.ndarray:
    """Start positions of all suffixes of ``text`` (uint8) in order.

    With ``depth`` suffixes that agree in so many bytes may stand in any order
    among themselves.
    """
    if len(text) < 2:
        return np.arange(len(text))
    small = _smaller_than_next(text)
    starts = np.flatnonzero(small[1:] & ~small[:-1]) + 1  # leftmost-smaller suffixes
    if len(starts) < 2:
        return _induce(text, small, starts)
    # the first pass orders the substrings between neighbouring starts
    order = _induce(text, small, starts[np.argsort(text[starts], kind="stable")])
    place = np.full(len(text), -1)
    place[starts] = np.arange(len(starts))
    order = place[order]
    order = order[order >= 0]
    lengths = np.diff(starts, append=len(text) - 1) + 1
    rank = np.empty(len(starts), np.int64)
    rank[order] = np.cumsum(np.concatenate(([0], _differ(text, starts, lengths, order))))
    # sort the string of their ranks, doubling the part that is in order
    span = 1
    while rank.max() + 1 < len(rank) and (depth is None or span < depth):
        after = np.zeros(len(rank), np.int64)
        after[:-span] = rank[span:] + 1
        key = rank * (len(rank) + 1) + after
        order = np.argsort(key)
        rank[order] = np.cumsum(np.concatenate(([0], key[order[1:]] != key[order[:-1]])))
        span *= 2
    return _induce(text, small, starts[np.argsort(rank, kind="stable")])


def _differ(text: np.ndarray, starts: np.ndarray, lengths: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Whether neighbours in ``order`` are different substrings."""
    a, b = order[:-1], order[1:]
    differ = (lengths[a] != lengths[b]) | (np.maximum(a, b) == len(starts) - 1)
    open_ = np.flatnonzero(~differ)
    k = 0
    while len(open_):
        x, y = a[open_], b[open_]
        same = text[starts[x] + k] == text[starts[y] + k]
        differ[open_[~same]] = True
        k += 1
        open_ = open_[same & (k < lengths[x])]
    return differ
