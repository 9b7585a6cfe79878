"""Texts rearranged for filling in the middle: cuts by definition, and exact round trips."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from storelens.llm import jobs
from storelens.llm.fill_in_middle import WaveletMatrix, cut_points, fill_in_middle, restored
from tests.llm.rows import clashing, documents


def test_ranks_equal_counting():
    rng = np.random.default_rng(1)
    for n in (0, 1, 511, 512, 513, 1500):
        symbols = rng.integers(0, 8, n).astype(np.uint8)
        matrix = WaveletMatrix(symbols)
        for end in {0, n, *rng.integers(0, n + 1, 20).tolist()}:
            for symbol in range(8):
                for depth in (1, 2, 3):
                    expected = sum(s >> 3 - depth == symbol >> 3 - depth for s in symbols[:end].tolist())
                    assert matrix.rank(symbol, end, depth) == expected


@pytest.mark.parametrize("text", ["", "a", "é€😀 z", " \n two  words\n", "x" * 1300 + " ü" * 300, "  a b"])
def test_cuts_fall_before_the_chosen_unit(text):
    octets = text.encode()
    characters = [len(text[:i].encode()) for i in range(len(text) + 1)]
    starts = [m.start() for m in re.finditer(rb"[^\x09-\x0d\x20]+", octets)]
    words = [0, *starts[1:], len(octets)] if starts else [0]
    for unit, places in (("character", characters), ("word", words)):
        n = len(places) - 1
        for few in range(0, n + 1, max(1, n // 7)):
            assert cut_points(octets, n + (n + 1) * 5, few, unit) == (n, places[few], len(octets) if n else 0)


def expected_output(doc_id, text):
    n, digest = len(text), hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return "plain", text, None, None
    if h[3] % 100 < 20:
        return "spm", f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}", a, b - a
    return "psm", f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}", a, b - a


def test_output_by_definition_and_back(spark):
    rng = random.Random(4)
    texts = [None, "", " ", "a", "<P>", "a <S> b", "<M", "<", "P><S", "é" * 70_000]
    texts += ["".join(rng.choices("ab é😀\n<PSM>", k=rng.randrange(40))) for _ in range(200)]
    docs = clashing(documents(spark, texts))
    moved = fill_in_middle(docs).withColumn("back", restored(F.col("output"), F.col("form")))
    rows = {r["doc_id"]: r for r in moved.collect()}
    for i, text in enumerate(texts, 1):
        r = rows[i]
        assert (r["form"], r["output"], r["prefix_chars"], r["middle_chars"]) == expected_output(i, text or "")
        assert r["back"] == (text or "") and r["n"] == len(text or "")
    assert {"plain", "psm", "spm"} == {r["form"] for r in rows.values()}


def test_word_cuts_and_odd_tables(spark):
    docs = documents(spark, ["one two  three\nfour"] * 50)
    words = {"", "one ", "two  ", "three\n", "four"}
    for r in fill_in_middle(docs, unit="word", percent=100, suffix_first_percent=0).collect():
        pieces = re.split("<.>", r["output"])[1:]
        assert all(re.sub(r"(\s+)(?=\S)", r"\1|", p).split("|")[0] in words for p in pieces)
    assert fill_in_middle(documents(spark, [])).count() == 0
    no_ids = docs.withColumn("doc_id", F.lit(None).cast("long"))
    assert fill_in_middle(no_ids).select("output").distinct().count() == 1


def test_digests_of_the_job(spark, tmp_path):
    texts = ["some text", None, "é " * 40]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    for r in jobs.middles_moved(spark, str(tmp_path)).collect():
        text = texts[r["doc_id"] - 1] or ""
        assert r["restored_sha256"] == hashlib.sha256(text.encode()).hexdigest()
        assert r["output_sha256"] == hashlib.sha256(expected_output(r["doc_id"], text)[1].encode()).hexdigest()
