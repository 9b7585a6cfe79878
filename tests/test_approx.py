"""Approximate queries stay within their stated error of exact answers."""

import math

from pyspark.sql import functions as F

from storelens.operators import approx, wording
from storelens.operators import cleaning
from storelens.plans.exports import processed_reviews, raw_exports


def test_distinct_reviewers_within_error(spark, data_dir):
    processed = processed_reviews(spark, data_dir)
    est = {(r[0], r[1], r[2]): r[3] for r in approx.approx_distinct_reviewers(processed).collect()}
    dated = processed.where(F.col("bank_code").isNotNull() & F.col("review_date").isNotNull())
    exact = {(r[0], r[1], r[2]): r[3] for r in dated.groupBy("bank_code", "review_year", "review_month")
             .agg(F.count_distinct("user_name")).collect()}
    assert set(est) == set(exact)
    for k, n in exact.items():
        assert abs(est[k] - n) <= (2 if n < 40 else 0.05 * n)


def test_length_quantiles_within_rank_error(spark, data_dir):
    processed = processed_reviews(spark, data_dir)
    lengths = {}
    for r in processed.select("bank_code", "text_length").collect():
        lengths.setdefault(r[0], []).append(r[1])
    for r in approx.approx_length_quantiles(processed).collect():
        xs = lengths[r["bank_code"]]
        n = len(xs)
        assert r["reviews"] == n
        for q, v in zip((0.1, 0.5, 0.9), (r["p10"], r["p50"], r["p90"])):
            assert v in xs
            assert sum(x < v for x in xs) <= q * n + 0.01 * n
            assert sum(x <= v for x in xs) >= q * n - 0.01 * n


def test_top_words_within_error(spark, data_dir):
    processed = processed_reviews(spark, data_dir)
    exact = {}
    for r in wording.word_counts(processed).collect():
        exact.setdefault(r[0], {})[r[1]] = r[2]
    got = {}
    for r in wording.approx_top_words(processed).collect():
        got.setdefault(r[0], {})[r[1]] = r[2]
    for bank, counts in exact.items():
        total = sum(counts.values())
        ranked = sorted(counts.values(), reverse=True)
        c20 = ranked[min(19, len(ranked) - 1)]
        listed = got.get(bank, {})
        assert len(listed) <= 20
        for word, est in listed.items():
            assert abs(est - counts[word]) <= 0.001 * total
            assert counts[word] >= c20 - 0.002 * total
        for word, c in counts.items():
            if c > c20 + 0.002 * total:
                assert word in listed


def test_stratified_sample_bounds_and_reproducible(spark, data_dir):
    processed = cleaning.preprocess(raw_exports(spark, data_dir), keep=["export_file", "line_no"])
    f = 0.01
    a = approx.stratified_sample(processed, f, seed=11)
    relaid = processed.repartition(7, "user_name")
    assert sorted(a.collect()) == sorted(approx.stratified_sample(relaid, f, seed=11).collect())
    population = {}
    for r in processed.collect():
        population[tuple(r)] = population.get(tuple(r), 0) + 1
    sampled = {}
    for r in a.collect():
        sampled[tuple(r)] = sampled.get(tuple(r), 0) + 1
    assert all(population.get(k, 0) >= v for k, v in sampled.items())
    sizes = {r[0]: r[1] for r in processed.groupBy("bank_code").count().collect()}
    picked = {r[0]: r[1] for r in a.groupBy("bank_code").count().collect()}
    for bank, n in sizes.items():
        k = picked.get(bank, 0)
        assert abs(k - f * n) <= 4 * math.sqrt(n * f * (1 - f)) + 1
