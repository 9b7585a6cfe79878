"""Benchmark passages inside documents, found by Wu-Manber search over words.

Every window of consecutive benchmark words is a passage to look for. A table
of word pairs tells how far the search may jump ahead; where it may not, a
hash of the words up to there selects passages, which are then compared with
the text itself.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.functions import pandas_udf

from storelens.llm.stored import stored

_FACTOR = np.uint64(0x9E3779B97F4A7C15)  # odd, with its bits well mixed

#: Bytes as the search reads them: A-Z in lower case, and a space for every ASCII character but 0-9 and a-z.
_READ = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or 48 <= b <= 57 or 97 <= b <= 122 else 32
              for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    """Lower-case words of ASCII digits and letters and any other characters beyond ASCII."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_READ).split()


def _codes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def _combined(codes: np.ndarray, starts: np.ndarray, words: int) -> np.ndarray:
    """Hash of so many words from each start on."""
    total = np.zeros(len(starts), np.uint64)
    for i in range(words):
        total = (total + codes[starts + i]) * _FACTOR
    return total


class PassageSearch:
    """Wu-Manber search for all passages of ``length`` words in some items.

    Passages stay where they are in the text of the items; the tables hold
    numbers only, some 25 bytes a word.
    """

    def __init__(self, items: list[tuple[str | None, list[bytes]]], length: int):
        words = [word for _, own in items for word in own]
        sizes = np.array([len(own) for _, own in items])
        self.length, self.block = length, min(2, length)
        self.names, self.firsts = [name for name, _ in items], np.cumsum(sizes) - sizes
        self.text = b" ".join(words)
        self.offsets = np.concatenate([[0], np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)])
        codes, before = _codes(words), np.arange(len(words)) - np.repeat(self.firsts, sizes)
        starts = np.flatnonzero(before <= np.repeat(sizes, sizes) - length).astype(np.int32)
        hashes = _combined(codes, starts, length)
        order = np.argsort(hashes)
        self.hashes, self.places = hashes[order], starts[order]
        # How far a search may jump from the block of words at hand; blocks with one hash share the shorter jump.
        self.bits = max(10, int(4 * len(words)).bit_length())
        self.jumps = np.full(1 << self.bits, min(length - self.block + 1, 255), np.uint8)
        blocks = np.flatnonzero(before >= self.block - 1) - (self.block - 1)
        to_end = np.clip(length - self.block - before[blocks], 0, 255).astype(np.uint8)
        np.minimum.at(self.jumps, self._slots(codes, blocks), to_end)

    def _slots(self, codes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        return (_combined(codes, starts, self.block) >> np.uint64(64 - self.bits)).astype(np.int64)

    def find(self, words: list[bytes], codes: np.ndarray) -> Iterator[tuple[int, int, set]]:
        """Start, end (exclusive) and items of every occurrence; ``codes`` are those of ``words``."""
        jumps = self.jumps[self._slots(codes, np.arange(len(words) - self.block + 1))].tolist()
        at, last, stops = self.length - self.block, len(jumps), []
        while at < last:
            if not jumps[at]:
                stops.append(at)
            at += jumps[at] or 1
        starts = np.array(stops, np.int64) - (self.length - self.block)
        hashes = _combined(codes, starts, self.length)
        low, high = (np.searchsorted(self.hashes, hashes, side) for side in ("left", "right"))
        for i in np.flatnonzero(low < high).tolist():
            start = int(starts[i])
            passage = b" ".join(words[start:start + self.length])
            places = self.places[low[i]:high[i]]
            same = [self.text[a:b - 1] == passage
                    for a, b in zip(self.offsets[places].tolist(), self.offsets[places + self.length].tolist())]
            if any(same):
                owners = np.searchsorted(self.firsts, places[same], "right") - 1
                yield start, start + self.length, {self.names[item] for item in owners.tolist()}


def searches(items: list[tuple[str | None, str]], window: int) -> list[PassageSearch]:
    """One search for each passage length; an item shorter than ``window`` is one passage."""
    by_length: dict[int, list] = defaultdict(list)
    for item, text in items:
        words = words_of(text)
        if words:
            by_length[min(window, len(words))].append((item, words))
    return [PassageSearch(found, length) for length, found in by_length.items()]


def _find_in(docs: DataFrame, items: list[tuple[str | None, str]], window: int) -> Column:
    shared = docs.sparkSession.sparkContext.broadcast(searches(items, window))

    @pandas_udf("n_words long, spans array<struct<start:long,end:long>>, items array<string>")
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        finders = shared.value
        for texts in batches:
            rows = []
            for text in texts:
                words, spans, hit = words_of(text), [], set()
                codes = _codes(words)
                for finder in finders:
                    for start, end, found in finder.find(words, codes):
                        spans.append((start, end))
                        hit |= found
                merged: list[dict] = []
                for start, end in sorted(spans):
                    if merged and start <= merged[-1]["end"]:
                        merged[-1]["end"] = max(end, merged[-1]["end"])
                    else:
                        merged.append({"start": start, "end": end})
                rows.append((len(words), merged, sorted(i for i in hit if i is not None)))
            yield pd.DataFrame(rows, columns=["n_words", "spans", "items"])
    return find(F.col("doc.text"))


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window: int = 10,
                   block_characters: int = 20_000_000) -> DataFrame:
    """Which words of each document lie in passages of ``benchmark``.

    ``docs`` needs ``text``, ``benchmark`` item_id and text. A passage is
    ``window`` consecutive words of an item, or all words of a shorter one.
    Returns one row per input row: ``doc`` (a struct of all its columns),
    n_words, n_hit (words inside any occurrence) and items (sorted ids, as
    strings, of items with occurrences). Null texts have no words; items
    without words match nothing, and a passage of an item without id counts
    in n_hit only. Repeated rows get the same result. An empty benchmark hits
    nothing.

    The benchmark is read in blocks of about ``block_characters``. The tables
    of one block at a time are built once and sent to the executors; they take
    about five bytes a character. Between blocks the
    documents are stored with what was found so far.
    """
    known = benchmark.where("text is not null").select(F.col("item_id").cast("string").alias("item"), "text")
    size = known.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(size / block_characters))
    rows = docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("doc"),
                       F.lit(0).cast("long").alias("n_words"),
                       F.expr("cast(array() as array<struct<start:bigint,end:bigint>>)").alias("spans"),
                       F.expr("cast(array() as array<string>)").alias("items"))
    for block in range(blocks):
        part = known.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block)
        found = _find_in(docs, [tuple(r) for r in part.collect()], window)
        rows = rows.withColumn("found", found).select(
            "doc", F.col("found.n_words").alias("n_words"),
            F.concat("spans", "found.spans").alias("spans"),
            F.array_union("items", "found.items").alias("items"))
        if block + 1 < blocks:
            rows = stored(rows, "benchmark_hits")
    covered = F.aggregate(
        F.array_sort("spans"), F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("total")),
        lambda done, span: F.struct(
            F.greatest(done["end"], span["end"]).alias("end"),
            (done["total"] + F.greatest(F.lit(0), span["end"] - F.greatest(span["start"], done["end"]))).alias("total")))
    return rows.select("doc", "n_words", covered["total"].alias("n_hit"), F.array_sort("items").alias("items"))


def without_benchmark(docs: DataFrame, benchmark: DataFrame, **settings) -> DataFrame:
    """``docs`` without the documents that hold a benchmark passage, all columns kept."""
    return benchmark_hits(docs, benchmark, **settings).where("n_hit = 0").select("doc.*")
