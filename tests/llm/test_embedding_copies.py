"""Linked embeddings against comparing all pairs."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from storelens.llm.embedding_copies import close_pairs, embedding_copies, unit_rows


def all_pairs(rows, threshold=0.9):
    """(vec_id, n_links, component_id, kept) by comparing every vector with every other."""
    def unit(v):
        if not v or any(x is None or not math.isfinite(x) for x in v) or not any(v):
            return None
        scale = max(map(abs, v))
        length = math.sqrt(sum((x / scale) ** 2 for x in v))
        return [x / scale / length for x in v]

    units = [unit(v) for _, v in rows]
    near = [[j for j, b in enumerate(units) if j != i and a and b and sum(x * y for x, y in zip(a, b)) >= threshold]
            for i, a in enumerate(units)]
    least = [i for i, _ in rows]
    for _ in rows:
        least = [min([least[i], *(least[j] for j in near[i])]) for i in range(len(rows))]
    return sorted((i, len(near[k]), least[k], i == least[k]) for k, (i, _) in enumerate(rows))


def made_up_vectors(n, width, seed=3):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(6, width)) * np.linspace(3, 0.1, width)
    vectors = centres[rng.integers(0, 6, n)] + rng.normal(size=(n, width)) * rng.choice([0.05, 0.4, 2], (n, 1))
    return [(i, v.tolist()) for i, v in enumerate((vectors * rng.choice([1e-200, 1, 1e200], (n, 1))), 10)]


@pytest.mark.parametrize("tile_bytes", [8 << 20, 12 * 8 * 7])
def test_links_and_components_equal_comparing_all_pairs(spark, tile_bytes):
    rows = made_up_vectors(150, 12)
    rows += [(1000 + i, rows[5][1]) for i in range(20)]  # one vector many times
    nan, inf = float("nan"), float("inf")
    rows += [(i, v) for i, v in enumerate(
        [None, [], [0.0] * 12, [0.0, -0.0], [1.0, None], [1.0, nan], [inf, 1.0], [1.0], [1.0, 0.1], [0.0, 5e-324]], 2000)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(3)
    for name in ("node", "component", "links", "copies", "part", "label", "unit"):
        vectors = vectors.withColumn(name, F.lit("extra"))
    found = embedding_copies(vectors, tile_bytes=tile_bytes)
    assert found.columns == ["vec_id", "n_links", "component_id", "kept"]
    assert sorted(tuple(r) for r in found.collect()) == all_pairs(rows)


def test_pairs_are_exact_for_any_threshold_and_density():
    rng = np.random.default_rng(5)
    for width in (1, 2, 5, 33):
        x, y = (unit_rows(rng.normal(size=(n, width)) + shift) for n, shift in ((700, 0.3), (90, 1.0)))
        for threshold in (0.2, 0.9, 0.999):
            found = [pair for p, q in close_pairs(x, y, threshold) for pair in zip(p.tolist(), q.tolist())]
            sure = np.argwhere(x @ y.T >= threshold + 1e-12)
            maybe = np.argwhere(x @ y.T >= threshold - 1e-12)
            assert {tuple(p) for p in sure.tolist()} <= set(found) <= {tuple(p) for p in maybe.tolist()}
            assert len(found) == len(set(found))


def test_odd_tables(spark):
    kind = "vec_id long, embedding array<float>"
    assert embedding_copies(spark.createDataFrame([], kind)).count() == 0
    nothing = embedding_copies(spark.createDataFrame([(1, None), (2, [])], kind))
    assert sorted(tuple(r) for r in nothing.collect()) == [(1, 0, 1, True), (2, 0, 2, True)]
    rows = [(None, [1.0, 0.0]), (4, [1.0, 0.1]), (4, [1.0, 0.1]), (None, [0.0, 1.0])]
    found = embedding_copies(spark.createDataFrame(rows, kind)).collect()
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, [
        (None, 2, 4, False), (4, 2, 4, True), (4, 2, 4, True), (None, 0, None, True)]))
