"""Runs of repeated words against a search over all periods."""

import hashlib
import random

import numpy as np

from storelens.llm import jobs
from storelens.llm.periodic_runs import periodic_runs, runs, sorted_suffixes
from tests.llm.rows import clashing, documents


def plain_runs(words, min_length=12):
    smallest = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        for i in range(len(words) - period + 1):
            if i + period == len(words) or words[i] != words[i + period]:
                length = i - start + period
                if length >= max(min_length, 2 * period):
                    smallest.setdefault((start, length), period)
                start = i + 1
    return sorted(((start, length, period) for (start, length), period in smallest.items()),
                  key=lambda r: (r[0], r[2]))


def collapsed(words, found):
    dropped = {i for start, length, period in found for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def made_up_texts(n):
    rng = random.Random(7)
    for _ in range(n):
        words = rng.choices("abcdef"[:rng.choice([1, 2, 2, 3, 6])], k=rng.randrange(50))
        yield " ".join(words + words[-rng.randrange(1, 8):] * rng.randrange(12))


def test_suffixes_are_sorted_with_their_common_prefixes():
    rng = np.random.default_rng(2)
    for _ in range(50):
        codes = np.append(rng.integers(0, 3, rng.integers(0, 40)), 9)
        order, rank, shared = sorted_suffixes(codes)
        suffixes = [codes[i:].tolist() for i in order]
        assert suffixes == sorted(suffixes) and (order[rank] == np.arange(len(codes))).all()
        for a, b, common in zip(suffixes, suffixes[1:], shared[1:]):
            assert common == next(i for i, (x, y) in enumerate(zip(a, b)) if x != y)


def test_runs_equal_a_search_over_all_periods(spark):
    texts = [None, "", " \n", "a", *made_up_texts(300), "x " * 30_000, " a b  " * 9]
    docs = clashing(documents(spark, texts)).repartition(3)
    for r in periodic_runs(docs).collect():
        text = texts[r["doc_id"] - 1] or ""
        words = [w.decode() for w in text.encode().split()]
        expected = [(0, 30_000, 1)] if len(words) == 30_000 else plain_runs(words)
        assert [tuple(run) for run in r["runs"]] == expected
        assert r["collapsed"] == collapsed(words, expected)
    assert periodic_runs(documents(spark, [])).count() == 0


def test_runs_of_any_length_and_nested_periods():
    # a b a b a b c repeated: a run of period 2 within each part, and one of period 7 over all.
    codes = np.array([-1] + [0, 1, 0, 1, 0, 1, 2] * 3 + [-2])
    assert [tuple(r) for r in runs(codes, 6).tolist()] == [(1, 6, 2), (1, 21, 7), (8, 6, 2), (15, 6, 2)]


def test_summary_of_the_job(spark):
    texts = [*made_up_texts(60), None, "a b c"]
    for r in jobs.repetitions(documents(spark, texts)).collect():
        words = (texts[r["doc_id"] - 1] or "").split()
        found = plain_runs(words)
        longest = max(found, key=lambda run: (run[1], -run[0], -run[2]), default=(None,) * 3)
        assert (r["n_runs"], r["start"], r["length"], r["period"]) == (len(found), *longest)
        assert r["exponent_milli"] == (1000 * longest[1] // longest[2] if found else None)
        lines = "".join("%d,%d,%d\n" % run for run in found)
        assert r["runs_sha256"] == hashlib.sha256(lines.encode()).hexdigest()
        assert r["collapsed_sha256"] == hashlib.sha256(collapsed(words, found).encode()).hexdigest()
