"""Near-duplicate documents by SimHash fingerprints.

Two 64-bit fingerprints that differ in at most ``distance`` bits agree on at
least ``blocks - distance`` of ``blocks`` blocks. Fingerprints are therefore
grouped by every choice of that many blocks, and the Hamming distance is
checked only within such a group.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.functions import pandas_udf

from storelens.llm.components import connected_components
from storelens.llm.stored import numbered, stored

SHINGLE_SEED = 42
_CHUNK = 1 << 14  # shingles whose bits are unpacked at once


def simhash(text: str | None, words: int = 3) -> int:
    """64-bit fingerprint of the lower-cased word shingles of ``text``, as a signed integer.

    Only A-Z are lower-cased and only ASCII white space separates words.
    Repeated shingles count each time. A shorter text is one shingle; a text
    without words has fingerprint zero.
    """
    found = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not found:
        return 0
    starts = [found[i:] for i in range(min(words, len(found)))]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, zip(*starts)), repeat(SHINGLE_SEED)),
                         np.uint64)
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), _CHUNK):
        octets = hashes[i:i + _CHUNK].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    bits = np.packbits(ones * 2 > len(hashes), bitorder="little")
    return int(bits.view(np.int64)[0])


def fingerprints(words: int):
    """Column function from text to fingerprint (long)."""
    @pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, words) for t in texts], dtype="int64")
    return fingerprint


def block_masks(blocks: int, distance: int) -> list[int]:
    """One mask, as a signed integer, for each choice of ``blocks - distance`` of the blocks."""
    edges = [64 * i // blocks for i in range(blocks + 1)]
    parts = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    masks = [sum(chosen) for chosen in combinations(parts, blocks - distance)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def star_links(nodes: np.ndarray, prints: np.ndarray, distance: int) -> Iterator[tuple[int, int]]:
    """Links from each node to the smallest one it is connected with inside one group.

    Reached fingerprints are compared only with those not reached yet, so a
    dense group costs little more than its size and never lists all pairs.
    """
    left = np.arange(len(nodes))
    while len(left) > 1:
        reached, left, at = [left[:1]], left[1:], 0
        queue = reached[0]
        while at < len(queue) and len(left):
            near = np.bitwise_count(prints[left] ^ prints[queue[at]]) <= distance
            if near.any():
                queue = np.concatenate([queue, left[near]])
                left = left[~near]
            at += 1
        if len(queue) > 1:
            members = nodes[queue]
            least = members.min()
            yield from ((m, least) for m in members.tolist() if m != least)


def _links_of_sorted_groups(distance: int):
    keys = ["block", "part", "tile", "tile2"]

    def links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []  # rows of the group that the next batch may continue

        def search(rows: pd.DataFrame) -> pd.DataFrame:
            values = rows[keys].to_numpy()
            cuts = np.flatnonzero((values[1:] != values[:-1]).any(axis=1)) + 1
            bounds = [0, *cuts.tolist(), len(rows)]
            nodes = rows["node"].to_numpy()
            prints = rows["fingerprint"].to_numpy().view(np.uint64)
            found = {pair for a, b in zip(bounds, bounds[1:]) if b - a > 1
                     for pair in star_links(nodes[a:b], prints[a:b], distance)}
            return pd.DataFrame(list(found), columns=["node", "other"], dtype="int64")

        for batch in batches:
            if not len(batch):
                continue
            if held and not (held[0][keys].iloc[0] == batch[keys].iloc[-1]).all():
                batch, held = pd.concat([*held, batch], ignore_index=True), []
            elif held:
                held.append(batch)
                continue
            last = (batch[keys] == batch[keys].iloc[-1]).all(axis=1).to_numpy()
            start = len(batch) - int(last[::-1].argmin()) if not last.all() else 0
            if start:
                yield search(batch.iloc[:start])
            held = [batch.iloc[start:]]
        if held:
            yield search(pd.concat(held, ignore_index=True))
    return links


def _components(nodes: DataFrame, distance: int = 3, blocks: int = 6, tile_rows: int = 20_000) -> DataFrame:
    """Smallest node that links connect with each other one; ``nodes`` has node and fingerprint."""
    masks = [F.struct(F.lit(i).cast("long").alias("block"),
                      F.col("fingerprint").bitwiseAND(F.lit(m)).alias("part"))
             for i, m in enumerate(block_masks(blocks, distance))]
    keyed = nodes.where("node is not null").select("node", "fingerprint", F.inline(F.array(*masks)))
    shared = (keyed.groupBy("block", "part").count().where("count > 1")
              .select("block", "part", F.ceil(F.col("count") / tile_rows).alias("tiles")))
    tile = F.pmod(F.xxhash64("fingerprint"), F.col("tiles"))
    tiled = (keyed.join(shared, ["block", "part"])
             .select("node", "fingerprint", "block", "part", tile.alias("own"),
                     F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1)).alias("with"))
             .select("node", "fingerprint", "block", "part",
                     F.least("own", "with").alias("tile"), F.greatest("own", "with").alias("tile2")))
    links = (tiled.repartition("block", "part", "tile", "tile2")
             .sortWithinPartitions("block", "part", "tile", "tile2")
             .mapInPandas(_links_of_sorted_groups(distance), "node long, other long"))
    return connected_components(links)


def near_copies(docs: DataFrame, words: int = 3, distance: int = 3, blocks: int = 6,
                tile_rows: int = 20_000) -> DataFrame:
    """Fingerprint and component of every document.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.
    Documents are linked when their fingerprints differ in at most
    ``distance`` bits; a component holds all documents that links connect.
    Returns doc_id, fingerprint (16 hex digits) and component_id, the
    smallest ``doc_id`` of the component. Null and empty texts have
    fingerprint zero and link like any other. Repeated rows give repeated
    results. Rows without id get a
    component only from documents with one. No rows give no rows.

    Equal fingerprints are one node. A group of more than ``tile_rows``
    nodes is cut into tiles, and each pair of tiles is one unit of work, so
    no task holds an unbounded group and no pair goes unchecked. More
    ``blocks`` give smaller groups at the price of more of them.
    """
    prints = stored(docs.select("doc_id", fingerprints(words)("text").alias("fingerprint")), "fingerprints")
    nodes = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "fingerprint_nodes")
    groups = nodes.join(_components(nodes, distance, blocks, tile_rows), "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id"))
    return prints.join(groups, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def without_near_copies(docs: DataFrame, words: int = 3, **settings) -> DataFrame:
    """``docs`` with exactly one row of each near-duplicate component, all columns kept.

    The smallest ``doc_id`` stays, and one row of it if the id repeats. Rows
    without id are compared like all others and stay only if their whole
    component has no id. ``settings`` are those of ``near_copies``.
    """
    rows = numbered(docs)
    prints = rows.select("row", "doc.doc_id", fingerprints(words)("doc.text").alias("fingerprint"))
    first = F.min(F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", "row")).alias("first")
    # Numbered in the order of preference, so the smallest node of a component holds the row that stays.
    nodes = stored(prints.groupBy("fingerprint").agg(first).orderBy("first")
                   .select("fingerprint", "first.row", F.monotonically_increasing_id().alias("node")),
                   "fingerprint_nodes")
    kept = nodes.join(_components(nodes, **settings), "node", "left_anti")
    return rows.join(kept.select("row"), "row", "left_semi").select("doc.*")
