"""Near-duplicate embeddings by tiled comparison in the order of principal components.

Vectors are turned so that their leading dimensions hold most of the
variance, sorted by these and cut into tiles. Two tiles are compared only if
their bounds leave room for a close pair. A comparison adds up the leading
dimensions first: what the others can still add is at most the product of
their norms, so most pairs are given up early. The turn changes no cosine,
and no pair that reaches the threshold is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.feature import Normalizer, PCA
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, functions as F

from storelens.llm.components import connected_components
from storelens.llm.stored import stored

_ROWS = 512  # vectors of one tile that are compared at once with all of the other
_PAIRS = 1 << 16  # pairs whose remaining dimensions are added up at once
_SORTED_BY = 8  # leading dimensions that decide the order
_LINKS = "node long, other long, links long"


def close_pairs(x: np.ndarray, y: np.ndarray, threshold: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers in ``x`` and ``y`` of all pairs whose product reaches ``threshold``.

    Rows have length 1 and are never compared further than needed: the
    first quarter of the dimensions is added up for all pairs, then the half
    and the whole for those that can still reach the threshold.
    """
    width = x.shape[1]
    quarter, half = -(-width // 4), -(-width // 2)

    def rest(rows: np.ndarray, start: int) -> np.ndarray:
        return np.sqrt(np.square(rows[:, start:]).sum(axis=1))

    # The norm of the remaining dimensions as one more dimension turns the product into its upper bound.
    # Single precision will do for a bound if the threshold is lowered by its error.
    bound_x, bound_y = (np.column_stack([rows[:, :quarter], rest(rows, quarter)]).astype(np.float32) for rows in (x, y))
    lowered = threshold - 4 * (quarter + 2) * np.finfo(np.float32).eps
    half_x, half_y = rest(x, half), rest(y, half)
    for a in range(0, len(x), _ROWS):
        i, j = np.divmod(np.flatnonzero(bound_x[a:a + _ROWS] @ bound_y.T >= lowered), len(y))
        if len(i) * 8 > min(_ROWS, len(x) - a) * len(y):
            i, j = np.nonzero(x[a:a + _ROWS] @ y.T >= threshold)
            yield i + a, j
            continue
        for b in range(0, len(i), _PAIRS):
            p, q = i[b:b + _PAIRS] + a, j[b:b + _PAIRS]
            so_far = np.einsum("ij,ij->i", x[p, :half], y[q, :half])
            open_ = so_far + half_x[p] * half_y[q] >= threshold - 1e-9
            p, q = p[open_], q[open_]
            linked = so_far[open_] + np.einsum("ij,ij->i", x[p, half:], y[q, half:]) >= threshold
            yield p[linked], q[linked]


def joined(root: np.ndarray, p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """``root`` of every node after linking nodes ``p`` with ``q``; roots stand for connected nodes."""
    while True:
        a, b = root[p], root[q]
        differ = a != b
        if not differ.any():
            return root
        p, q, a, b = p[differ], q[differ], a[differ], b[differ]
        root[np.maximum(a, b)] = np.minimum(a, b)
        while (root[root] != root).any():
            root = root[root]


def unit_rows(values: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1, however large or small their values are."""
    values = values / np.abs(values).max(axis=1, keepdims=True)
    return values / np.sqrt(np.square(values).sum(axis=1, keepdims=True))


def _tiles(turn: np.ndarray, rows: int):
    def tiles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        number = 0

        def tile(part: pd.DataFrame) -> pd.DataFrame:
            nonlocal number
            values = np.stack(part["embedding"].to_list()).astype(np.float64)
            single = values.astype(np.float32)
            turned = unit_rows(values) @ turn
            number += 1
            return pd.DataFrame({
                "part": part["part"].iloc[:1], "number": number,
                "nodes": part["node"].to_numpy(np.int64).tobytes(),
                "copies": part["copies"].to_numpy(np.int64).tobytes(),
                "vectors": (single if (single == values).all() else values).tobytes(),
                "low": [turned.min(axis=0)], "high": [turned.max(axis=0)]})

        for batch in batches:
            held.append(batch)
            while sum(map(len, held)) >= rows:
                every = pd.concat(held, ignore_index=True)
                yield tile(every.iloc[:rows])
                held = [every.iloc[rows:]]
        rest = pd.concat(held, ignore_index=True) if held else pd.DataFrame()
        if len(rest):
            yield tile(rest)
    return tiles


def _compared(turn: np.ndarray, threshold: float):
    def compared(pair: pd.DataFrame) -> pd.DataFrame:
        nodes = [np.frombuffer(b, np.int64) for b in pair["nodes"]]
        copies = [np.frombuffer(b, np.int64) for b in pair["copies"]]
        units = []
        for octets, own in zip(pair["vectors"], nodes):
            kind = np.float32 if len(octets) == 4 * len(own) * len(turn) else np.float64
            values = np.frombuffer(octets, kind).reshape(len(own), -1)
            units.append(unit_rows(values.astype(np.float64)) @ turn)
        alone = len(nodes) == 1  # a tile compared with itself
        first = 0 if alone else len(nodes[0])
        every, weights = np.concatenate(nodes), np.concatenate(copies)
        root, links = np.arange(len(every)), np.zeros(len(every), np.int64)
        for p, q in close_pairs(units[0], units[-1], threshold):
            q = q + first
            if alone:
                p, q = p[p != q], q[p != q]
            else:
                links += np.bincount(q, weights[p], len(every)).astype(np.int64)
            links += np.bincount(p, weights[q], len(every)).astype(np.int64)
            root = joined(root, p, q)
        linked = links > 0
        return pd.DataFrame({"node": every[linked], "other": every[root[linked]], "links": links[linked]})
    return compared


def _links(nodes: DataFrame, width: int, n: int, threshold: float, tile_bytes: int) -> DataFrame:
    """Links of every node with others (node, other, links), once for each pair of tiles.

    ``other`` is one node that links connect it with; ``links`` counts rows.
    """
    spark = nodes.sparkSession
    largest = F.array_max(F.transform("embedding", F.abs))
    scaled = nodes.withColumn("scaled", array_to_vector(F.transform("embedding", lambda v: v / largest)))
    units = Normalizer(inputCol="scaled", outputCol="unit").transform(scaled).drop("scaled")
    model = PCA(k=width, inputCol="unit", outputCol="turned").fit(units)
    turn = model.pc.toArray()
    # Unit vectors whose cosine reaches the threshold are no further apart than this.
    reach = float(np.sqrt(2 - 2 * threshold))
    turned = vector_to_array("turned")
    order = [F.floor(turned[i] / max(reach, 0.01)) for i in range(min(width, _SORTED_BY))]
    # Small tables are cut finer, so that all cores share the work.
    rows = max(1, min(tile_bytes // (8 * width), -(-n // 8)))
    tiles = stored(
        model.transform(units).repartitionByRange(-(-n // rows), *order, "node")
        .sortWithinPartitions(*order, "node")
        .select("node", "copies", "embedding", F.spark_partition_id().alias("part"))
        .mapInPandas(_tiles(turn, rows), "part int, number int, nodes binary, copies binary, vectors binary, "
                                         "low array<double>, high array<double>"), "embedding_tiles")
    bounds = tiles.select("part", F.struct("part", "number").alias("tile"), "low", "high")
    last = tiles.agg(F.max("part")).first()[0]
    others = bounds.select(F.col("part").alias("with"), F.col("tile").alias("tile2"), F.col("low").alias("low2"),
                           F.col("high").alias("high2"))
    apart = F.aggregate(F.arrays_zip("low", "high", "low2", "high2"), F.lit(0.0), lambda total, d: total + F.pow(
        F.greatest(d["low"] - d["high2"], d["low2"] - d["high"], F.lit(0.0)), F.lit(2)))
    pairs = (bounds.withColumn("with", F.explode(F.sequence(F.col("part"), F.lit(last))))
             .join(others, "with").where(F.col("tile") <= F.col("tile2"))
             .where(apart <= reach * reach + 1e-9)
             .select(F.struct("tile", "tile2").alias("pair"),
                     F.explode(F.array_distinct(F.array("tile", "tile2"))).alias("tile")))
    tasks = min((last + 1) * (last + 2) // 2, 10_000)
    return (tiles.withColumn("tile", F.struct("part", "number")).join(pairs, "tile")
            .select("pair", "nodes", "copies", "vectors").repartition(tasks, "pair")
            .groupBy("pair").applyInPandas(_compared(turn, threshold), _LINKS))


def _usable(embedding: Column) -> Column:
    """Whether a vector has a direction: finite components, not all of them zero."""
    broken = F.exists(embedding, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    return F.coalesce(~broken & F.exists(embedding, lambda v: v != 0), F.lit(False))


def embedding_copies(vectors: DataFrame, threshold: float = 0.9, tile_bytes: int = 8 << 20) -> DataFrame:
    """Links and component of every embedding.

    ``vectors`` needs ``vec_id`` and ``embedding`` (an array of numbers);
    other columns are ignored. Two vectors are linked when their cosine, in
    double precision, is ``threshold`` (above 0) or more. Returns one row per
    input row: vec_id, n_links (other rows linked directly), component_id
    (smallest ``vec_id`` that links connect, itself included) and kept
    (whether that is its own).

    Vectors that are null, empty or zero, or hold null or non-finite
    components, link with nothing. A shorter vector counts as if zeros
    followed. Repeated rows link with each other. Rows without id link like
    any other and have a component only from rows with an id. No rows give no
    rows.

    Equal vectors are compared once, with their number. A task holds two
    tiles of at most ``tile_bytes`` each, whatever they contain.
    """
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    usable = rows.where(_usable(F.col("embedding")))
    width = usable.agg(F.max(F.size("embedding"))).first()[0] or 0
    padded = F.concat("embedding", F.array_repeat(F.lit(0.0), F.lit(width) - F.size("embedding")))
    usable = usable.withColumn("embedding", padded)
    nodes = stored(usable.groupBy("embedding").agg(F.count("*").alias("copies"), F.min("vec_id").alias("least"))
                   .withColumn("node", F.monotonically_increasing_id()), "embedding_nodes")
    n = nodes.count()
    links = (_links(nodes, width, n, threshold, tile_bytes) if n > 1
             else vectors.sparkSession.createDataFrame([], _LINKS))
    links = stored(links, "embedding_links")
    counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    found = (nodes.join(counts, "node", "left").join(connected_components(links.select("node", "other")), "node", "left")
             .withColumn("component", F.coalesce("component", "node")))
    ids = found.groupBy("component").agg(F.min("least").alias("component_id"))
    found = found.join(ids, "component").select(
        "embedding", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    linked = usable.join(found, "embedding").select("vec_id", "n_links", "component_id")
    alone = rows.where(~_usable(F.col("embedding"))).select(
        "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.unionByName(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
