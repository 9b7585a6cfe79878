"""Stretches of text that repeat the same words over and over.

Words that occur twice in a row (squares) are found with an enhanced suffix
array: where neighbouring suffixes share ``depth`` words, two of them that
start ``depth`` words apart are a square whose period the next word breaks.
Moving a square to the left as far as the words agree gives the whole run.
Many short documents share one array; a long one has its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.functions import pandas_udf

BLOCK_WORDS = 200_000  # documents are searched together up to so many words
_CHUNK = 1 << 20  # suffixes or words compared at once


def sorted_suffixes(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Suffix array, its inverse, and how many codes each suffix shares with the one before.

    The last code must be unique. Sorts by the first 1, 2, 4, ... codes, each
    time only the suffixes that are still tied. The ranks by each length are
    kept, as they tell whether two stretches of that length are equal.
    """
    n = len(codes)
    places = np.arange(n, dtype=np.int32)
    order = np.argsort(codes, kind="stable").astype(np.int32)
    first = np.concatenate([[True], codes[order[1:]] != codes[order[:-1]]])  # of suffixes that are tied
    ranks, width = [], 1
    while True:
        group = np.maximum.accumulate(np.where(first, places, 0))
        rank = np.empty(n, np.int32)
        rank[order] = group
        ranks.append(rank)
        tied = np.flatnonzero(~(first & np.append(first[1:], True)))
        if not len(tied):
            break
        suffixes = order[tied]
        key = group[tied].astype(np.int64) * n + rank[suffixes + width]
        by_key = np.argsort(key, kind="stable")
        key, order[tied] = key[by_key], suffixes[by_key]
        first[tied[1:]] |= key[1:] != key[:-1]
        width *= 2
    shared = np.zeros(n, np.int32)
    at = np.flatnonzero(ranks[0][order[1:]] == ranks[0][order[:-1]]) + 1
    left, right = order[at - 1], order[at]
    for level in reversed(range(len(ranks))):
        step = (ranks[level][left] == ranks[level][right]).astype(np.int32) << level
        left, right = left + step, right + step
    shared[at] = right - order[at]
    return order, ranks[-1], shared


def _nearest_before(values: np.ndarray, at: np.ndarray, most: np.ndarray) -> np.ndarray:
    """For each place ``at`` the nearest one before it whose value is ``most`` or less.

    The first value must be low enough for all. Steps back over the longest
    stretches of 1, 2, 4, ... values that are all higher.
    """
    least = [values]  # the smallest of the 1, 2, 4, ... values that end at each place
    while (least[-1][at - 1] > most).any():
        step = 1 << len(least) - 1
        longer = least[-1].copy()
        np.minimum(longer[step:], least[-1][:-step], out=longer[step:])
        least.append(longer)
    found = at - 1
    for level in reversed(range(len(least))):
        found = found - ((least[level][found] > most).astype(np.int64) << level)
    return found


def _squares(codes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Start and period of all squares whose period the next code breaks."""
    order, rank, shared = sorted_suffixes(codes)
    at = np.flatnonzero(shared)
    if not len(at):
        return
    # The suffixes low to at-1 and at to high share shared[at] codes and differ in the next.
    depth = shared[at]
    low = _nearest_before(shared, at, depth)
    n = len(codes)
    high = n - 1 - _nearest_before(np.append(0, shared[::-1]).astype(np.int32), n - at, depth - 1)
    left_smaller = at - low <= high - at + 1
    begin, size = np.where(left_smaller, low, at), np.where(left_smaller, at - low, high - at + 1)
    other, other_end = np.where(left_smaller, at, low), np.where(left_smaller, high, at - 1)
    before = np.concatenate([[0], np.cumsum(size)])
    cuts = np.unique(np.searchsorted(before, np.arange(0, before[-1], _CHUNK))).tolist()
    for a, b in zip(cuts, [*cuts[1:], len(at)]):
        which = np.repeat(np.arange(a, b), size[a:b])
        suffixes = order[np.arange(before[a], before[b]) - before[which] + begin[which]]
        for shift in (depth[which], -depth[which]):
            partners = suffixes + shift
            found = rank[np.clip(partners, 0, n - 1)]
            square = (found >= other[which]) & (found <= other_end[which]) & (partners >= 0) & (partners < n)
            yield np.minimum(suffixes, partners)[square], depth[which][square]


def _agreeing_back(codes: np.ndarray, start: np.ndarray, period: np.ndarray) -> np.ndarray:
    """The earliest start from which on each stretch keeps its period."""
    start, open_, width = start.copy(), np.arange(len(start)), 8
    while len(open_):
        still = []
        for some in np.array_split(open_, -(-len(open_) * width // _CHUNK)):
            back = np.maximum(start[some, None] - np.arange(1, width + 1), 0)
            differs = codes[back] != codes[back + period[some, None]]
            ended = differs.any(axis=1)
            start[some] -= np.where(ended, differs.argmax(axis=1), width)
            still.append(some[~ended])
        open_, width = np.concatenate(still), min(2 * width, 4096)
    return start


def runs(codes: np.ndarray, min_length: int) -> np.ndarray:
    """Start, length and period of all runs in ``codes``, ordered by start, then period.

    A run has a smallest period, is at least twice as long, and cannot grow
    in either direction. The first and the last code must be unique.
    """
    squares = [np.stack(found, axis=1).astype(np.int64) for found in _squares(codes)]
    left = np.concatenate(squares) if squares else np.empty((0, 2), np.int64)
    left[:, 0] += 2 * left[:, 1]  # the end of each square
    left = left[np.lexsort((left[:, 1], left[:, 0]))]
    found = [np.empty((0, 3), np.int64)]
    # The squares that end at one place, shortest first. Those that only repeat a shorter period go with its run.
    while len(left):
        first = np.flatnonzero(np.diff(left[:, 0], prepend=-1))
        end, period = left[first].T
        start = _agreeing_back(codes, end - 2 * period, period)
        found.append(np.stack([start, end - start, period], axis=1)[end - start >= min_length])
        own = np.repeat(np.arange(len(first)), np.diff(first, append=len(left)))
        within = (left[:, 1] % period[own] == 0) & (left[:, 0] - 2 * left[:, 1] >= start[own])
        left = left[~within]
    every = np.concatenate(found)
    return every[np.lexsort((every[:, 2], every[:, 0]))]


def _search(texts: list[list[bytes]], min_length: int) -> Iterator[tuple[np.ndarray, str]]:
    """Runs of each text, given as words, and the text without their repetitions."""
    starts, codes = [], [np.zeros(1, np.int64)]
    at = 1
    for words in texts:
        # Each word stands for the place where its text has it first, so texts share no codes.
        seen: dict[bytes, int] = {}
        starts.append(at)
        codes.append(np.fromiter(map(seen.setdefault, words, range(at, at + len(words))), np.int64, len(words)))
        at += len(words) + 1
        codes.append(np.array([at - 1]))
    found = runs(np.concatenate(codes), min_length)
    bounds = np.searchsorted(found[:, 0], [*starts, at]).tolist()
    for words, start, a, b in zip(texts, starts, bounds, bounds[1:]):
        own = found[a:b] - [start, 0, 0]
        if len(own):
            keep = np.ones(len(words), bool)
            for first, length, period in own.tolist():
                keep[first + period:first + length] = False
            words = compress(words, keep.tolist())
        yield own, b" ".join(words).decode()


def _found(min_length: int):
    @pandas_udf("starts array<long>, lengths array<long>, periods array<long>, collapsed string")
    def found(texts: pd.Series) -> pd.DataFrame:
        results: list[tuple] = []
        held: list[list[bytes]] = []
        total = 0
        for text in texts:
            held.append((text or "").encode().split())
            total += len(held[-1])
            if total >= BLOCK_WORDS:
                results += _search(held, min_length)
                held, total = [], 0
        results += _search(held, min_length)
        return pd.DataFrame({**{name: [r[:, i] for r, _ in results] for i, name in
                                enumerate(("starts", "lengths", "periods"))},
                             "collapsed": [text for _, text in results]})
    return found


def periodic_runs(docs: DataFrame, min_length: int = 12) -> DataFrame:
    """Runs of repeated words in every document, and the text without the repetitions.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Words
    are separated by ASCII white space and compared exactly. A run is a
    stretch of at least ``min_length`` words in which every word equals the
    one ``period`` words before it; it holds its period twice at least and
    cannot grow in either direction.

    Returns doc_id, runs (start, length and period in words, ordered by start,
    then period) and collapsed: the words joined by single spaces, of each run
    only the first period. Null, empty and blank texts have no runs and
    collapse to an empty text. Repeated rows give repeated results, and no
    rows give none.
    """
    run = F.arrays_zip(F.col("found.starts").alias("start"), F.col("found.lengths").alias("length"),
                       F.col("found.periods").alias("period"))
    return (docs.select("doc_id", _found(min_length)("text").alias("found"))
            .select("doc_id", run.cast("array<struct<start:long,length:long,period:long>>").alias("runs"),
                    "found.collapsed"))
