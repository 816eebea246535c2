"""Shingle sets, MinHash signatures and exact set comparison for code that runs inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd

#: Texts are hashed in stretches of about this many bytes, which bounds memory.
STRETCH_BYTES = 1_000_000

_BASE = 0x9E3779B97F4A7C15 | 1


def mixed(x: np.ndarray) -> np.ndarray:
    """64-bit values with their bits spread evenly."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def stretches(texts: list[str | None]) -> Iterator[list[bytes]]:
    """The texts as UTF-8 in order, some at a time; null as empty."""
    some, size = [], 0
    for text in texts:
        some.append((text or "").encode("utf-8", "replace"))
        size += len(some[-1])
        if size >= STRETCH_BYTES:
            yield some
            some, size = [], 0
    if some:
        yield some


def windows(tokens: np.ndarray, counts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``width`` neighbouring tokens, and how many each text has.

    ``tokens`` holds the texts' tokens one after the other, ``counts`` their
    number per text.  A text with fewer tokens than ``width`` has one window
    of all of them, an empty one none.
    """
    n, ends = len(tokens), np.cumsum(counts)
    hashes = np.zeros(n, np.uint64)
    for k in range(min(width, n)):
        hashes[: n - k] += tokens[k:] * np.uint64((2 * k + 1) * 0xD6E8FEB86659FD93 % (1 << 64))
    keep = np.ones(n, bool)
    for k in range(1, width):  # no window starts in the last places of a text
        keep[(ends - k)[counts >= k]] = False
    own = np.maximum(counts - width + 1, 0)
    for text in np.flatnonzero((counts > 0) & (counts < width)):
        first = ends[text] - counts[text]
        factors = np.arange(1, 2 * counts[text], 2, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93)
        hashes[first], keep[first], own[text] = (tokens[first : ends[text]] * factors).sum(dtype=np.uint64), True, 1
    return mixed(hashes[keep]), own


def word_shingles(texts: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``width`` neighbouring words of each text, and how many each text has."""
    data = np.frombuffer(b" ".join(texts) + b" ", np.uint8)
    space = (data == 32) | ((data >= 9) & (data <= 13))
    edge = np.diff(np.concatenate(([True], space)).astype(np.int8))
    start, stop = np.flatnonzero(edge == -1), np.flatnonzero(edge == 1)
    # a word's hash: a polynomial in its bytes, from differences of one running sum
    power = np.full(len(data), _BASE, np.uint64)
    power[0] = 1
    power = np.cumprod(power, dtype=np.uint64)
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * power, dtype=np.uint64)))
    back = np.full(len(data), pow(_BASE, -1, 1 << 64), np.uint64)
    back[0] = 1
    back = np.cumprod(back, dtype=np.uint64)
    words = mixed((total[stop] - total[start]) * back[start]) if len(start) else np.zeros(0, np.uint64)
    ends = np.cumsum([len(t) + 1 for t in texts])
    counts = np.diff(np.concatenate(([0], np.searchsorted(start, ends))))
    return windows(words, counts, width)


def character_shingles(texts: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``width`` neighbouring bytes of each text, and how many each text has."""
    data = np.frombuffer(b"".join(texts), np.uint8).astype(np.uint64) + np.uint64(1)
    return windows(data, np.array([len(t) for t in texts]), width)


def split(hashes: np.ndarray, counts: np.ndarray) -> list[np.ndarray]:
    """The hashes of each text."""
    return np.split(hashes, np.cumsum(counts)[:-1])


def signatures(hashes: np.ndarray, counts: np.ndarray, functions: int) -> np.ndarray:
    """MinHash signatures: one row per text with any shingle, one column per hash function."""
    rng = np.random.default_rng(20)
    flips = rng.integers(0, 1 << 32, functions, dtype=np.uint32)
    factors = rng.integers(0, 1 << 31, functions, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    low = (hashes >> np.uint64(32)).astype(np.uint32)
    starts = (np.cumsum(counts) - counts)[counts > 0]
    out = np.empty((len(starts), functions), np.uint32)
    if len(starts):
        for i in range(functions):
            out[:, i] = np.minimum.reduceat((low ^ flips[i]) * factors[i], starts)
    return out


def linked(sets: list[np.ndarray], threshold: float) -> np.ndarray:
    """Matrix of the pairs of different sets whose Jaccard similarity is at least ``threshold``.

    Counts common elements by products of 0/1 matrices, some columns at a time.
    Elements of a single set only count for its size.
    """
    n, sizes = len(sets), np.array([len(s) for s in sets], np.float32)
    if n == 2:
        common = len(np.intersect1d(*sets, assume_unique=True))
        near = common > 0 and common >= threshold * (sizes.sum() - common) - 1e-3
        return np.array([[False, near], [near, False]])
    owner = np.repeat(np.arange(n), sizes.astype(np.int64))
    value, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times > 1
    place = np.cumsum(shared) - 1
    keep = shared[column]
    owner, column = owner[keep], place[column[keep]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common, width = np.zeros((n, n), np.float32), min(4096, int(shared.sum()))
    for first in range(0, int(shared.sum()), width or 1):
        a, b = np.searchsorted(column, (first, first + width))
        part = np.zeros((n, width), np.float32)
        part[owner[a:b], column[a:b] - first] = 1
        common += part @ part.T
    # integer comparison of intersection and union, exact for the sizes that fit in float32
    links = (common >= threshold * (sizes[:, None] + sizes[None, :] - common) - 1e-3) & (common > 0)
    np.fill_diagonal(links, False)
    return links


def local_groups(links: np.ndarray) -> np.ndarray:
    """For each row of a symmetric link matrix, the first row that it is connected with."""
    label = np.arange(len(links))
    while True:
        near = np.where(links, label[None, :], len(links)).min(axis=1, initial=len(links))
        new = np.minimum(label, near)
        new = np.minimum(new, new[new])
        if (new == label).all():
            return label
        label = new


def join_groups(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Notes links between rows ``a`` and ``b`` in ``label``, which names a connected row for each row."""
    one, two = label[a], label[b]
    np.minimum.at(label, np.maximum(one, two), np.minimum(one, two))
    while (label[label] != label).any():
        label[:] = label[label]


def whole_groups(batches: Iterator[pd.DataFrame], by: list[str]) -> Iterator[tuple[pd.DataFrame, np.ndarray]]:
    """Rows of a partition sorted by ``by``, in pieces that cut no group, each with the number of its row's group."""
    rest = None
    for batch in batches:
        batch = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
        if batch.empty:
            continue
        changed = np.zeros(len(batch), np.int64)
        for name in by:
            key = batch[name].to_numpy()
            changed[1:] |= key[1:] != key[:-1]
        group = np.cumsum(changed)
        last = int(np.searchsorted(group, group[-1]))
        if last:
            yield batch.iloc[:last], group[:last]
        rest = batch.iloc[last:]
    if rest is not None and len(rest):
        yield rest, np.zeros(len(rest), np.int64)


def grouped(batches: Iterator[pd.DataFrame], by: list[str]) -> Iterator[pd.DataFrame]:
    """The groups of a partition that is sorted by ``by``, one after the other."""
    for piece, group in whole_groups(batches, by):
        edges = [0, *(np.flatnonzero(np.diff(group)) + 1), len(piece)]
        for a, b in zip(edges, edges[1:]):
            yield piece.iloc[a:b]
