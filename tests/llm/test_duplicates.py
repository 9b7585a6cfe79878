"""Exact and near duplicates against brute force, with odd rows."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from storelens.llm.components import connected_components
from storelens.llm.exact_copies import exact_copies, without_copies
from storelens.llm.near_copies import block_masks, near_copies, simhash, star_links, without_near_copies
from tests.llm.rows import clashing, documents


def expected_copies(pairs):
    groups = defaultdict(list)
    for doc_id, text in pairs:
        groups[text or ""].append(doc_id)
    return {(i, max(ids), len(ids), i == max(ids), hashlib.sha256(text.encode()).hexdigest())
            for text, ids in groups.items() for i in ids}


@pytest.mark.parametrize("hot_share", [0.0, 0.2, 1.0])
def test_exact_copies_equal_grouping_by_text_however_many_texts_are_salted(spark, hot_share):
    texts = ["same"] * 40 + [None, "", " ", "Same", "é", "é", "x" * 300_000, "x" * 300_000, "x" * 299_999 + "y"]
    texts += [f"only {i}" for i in range(20)]
    docs = clashing(documents(spark, texts)).repartition(5)
    found = {tuple(r) for r in exact_copies(docs, hot_share=hot_share).collect()}
    assert found == expected_copies(enumerate(texts, 1))


def test_exact_copies_of_odd_tables(spark):
    assert exact_copies(documents(spark, [])).count() == 0
    twice = documents(spark, ["a", "b"]).union(documents(spark, ["a"]))
    assert sorted(tuple(r)[:4] for r in exact_copies(twice).collect()) == [
        (1, 1, 2, True), (1, 1, 2, True), (2, 2, 1, True)]
    no_ids = documents(spark, ["a", "a"]).withColumn("doc_id", F.lit(None).cast("long")).union(
        documents(spark, ["b"]))
    assert {tuple(r)[:4] for r in exact_copies(no_ids).collect()} == {(None, None, 2, True), (1, 1, 1, True)}


def test_texts_that_share_a_digest_are_not_merged(spark):
    docs = documents(spark, ["ab", "cd", "ab"])
    with pytest.raises(Exception, match="share a digest"):
        exact_copies(docs, digest=lambda t: F.length(t).cast("string")).collect()
    with pytest.raises(Exception, match="share a digest"):
        exact_copies(docs, digest=lambda t: F.length(t).cast("string"), hot_share=0.0).collect()


def test_without_copies_keeps_all_columns(spark):
    docs = clashing(documents(spark, ["a", "a", None, "", "b"]))
    kept = without_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [2, 4, 5]


def test_one_row_of_each_text_stays_when_ids_repeat_or_are_missing(spark):
    texts = ["a b c", "d e f", "g h i", "j k l", "m n o"]
    # Ids 1 and 2 are loaded twice, and id 1 stands for a different text too.
    rows = [(1, 0), (1, 0), (2, 1), (2, 1), (1, 2), (None, 0), (None, 3), (None, 3), (None, 4)]
    docs = clashing(spark.createDataFrame([(i, texts[t]) for i, t in rows], "doc_id long, text string")).repartition(4)
    for stage in (without_copies, without_near_copies):
        kept = stage(docs)
        assert kept.columns == docs.columns
        assert sorted((r["text"], r["doc_id"]) for r in kept.collect()) == list(zip(texts, [1, 2, 1, None, None]))


def test_near_copies_without_id_are_found(spark):
    words = [f"w{i}" for i in range(400)]
    text, other = " ".join(words), " ".join(reversed(words))
    changed = (" ".join([*words[:i], "other", *words[i + 1:]]) for i in range(400))
    near = next(t for t in changed if 0 < (plain_simhash(text) ^ plain_simhash(t)).bit_count() <= 3)
    docs = documents(spark, [text, near, other]).withColumn("doc_id", F.lit(None).cast("long"))
    assert without_near_copies(docs).count() == 2


def plain_simhash(text):
    separators = "\t\n\x0b\x0c\r "
    for mark in separators:
        text = text.replace(mark, " ")
    words = ["".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in w) for w in text.split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("text", ["", "  \n", "One", "one TWO", "a b c", "É\u00a0x y\x1cz É w", "a b c d " * 9,
                                  "ÀB\tc\x0bd\x0ce  f g\r\nh"])
def test_simhash_equals_its_definition(text):
    assert simhash(text) % (1 << 64) == plain_simhash(text)


def test_simhash_equals_spark_hash_of_a_single_shingle(spark):
    row = spark.range(1).select(F.xxhash64(F.lit("einen über den"))).first()
    assert simhash("Einen über den") == row[0]
    assert simhash(None) == 0


def test_every_close_pair_shares_a_choice_of_blocks():
    masks = block_masks(6, 3)
    rng = random.Random(5)
    for _ in range(300):
        a = rng.getrandbits(64)
        b = a
        for bit in rng.sample(range(64), 3):
            b ^= 1 << bit
        assert any((a ^ b) & m == 0 for m in masks)


def components_of(prints, distance=3):
    """Smallest id reachable through close fingerprints, by comparing all pairs."""
    label = list(range(len(prints)))
    changed = True
    while changed:
        changed = False
        for i in range(len(prints)):
            for j in range(len(prints)):
                if (prints[i] ^ prints[j]).bit_count() <= distance and label[j] < label[i]:
                    label[i], changed = label[j], True
    return label


def test_links_within_a_group_connect_what_all_pairs_connect():
    rng = random.Random(2)
    for _ in range(30):
        base = rng.getrandbits(64)
        prints = [base ^ sum(1 << rng.randrange(64) for _ in range(rng.randrange(5))) & (2 ** 64 - 1)
                  for _ in range(25)]
        links = dict(star_links(np.arange(25), np.array(prints, np.uint64), 3))
        assert [links.get(i, i) for i in range(25)] == components_of(prints)


@pytest.mark.parametrize("tile_rows", [20_000, 3])
def test_near_copies_equal_comparing_all_pairs(spark, tile_rows):
    rng = random.Random(1)
    words = [f"w{i}" for i in range(400)]
    texts = [None, "", "one", "ONE", "one two"]
    for _ in range(6):
        base = rng.choices(words, k=300)
        for _ in range(9):  # near copies of each base, and copies of those
            copy = list(base)
            copy[rng.randrange(300)] = rng.choice(words)
            texts.append(" ".join(copy))
        texts.append(texts[-1])
    texts += [" ".join(rng.choices(words, k=rng.randrange(1, 50))) for _ in range(40)]
    found = {r["doc_id"]: r for r in near_copies(clashing(documents(spark, texts)), tile_rows=tile_rows).collect()}
    prints = [plain_simhash(t or "") for t in texts]
    assert [int(found[i + 1]["fingerprint"], 16) for i in range(len(texts))] == prints
    assert [found[i + 1]["component_id"] - 1 for i in range(len(texts))] == components_of(prints)
    assert len(set(components_of(prints))) < len(set(prints))  # some links join different fingerprints


def test_near_copies_of_odd_tables(spark):
    assert near_copies(documents(spark, [])).count() == 0
    twice = documents(spark, ["a b c d", None]).union(documents(spark, ["a b c d"]))
    assert sorted((r["doc_id"], r["component_id"]) for r in near_copies(twice).collect()) == [(1, 1), (1, 1), (2, 2)]
    docs = clashing(documents(spark, ["a b", "A b", "c", None, ""]))
    kept = without_near_copies(docs)
    assert kept.columns == docs.columns and sorted(r["doc_id"] for r in kept.collect()) == [1, 3, 4]


def test_components_of_chains_loops_and_repeats(spark):
    chain = [(i, i + 1) for i in range(10, 60)] + [(5, 5), (3, 4), (4, 3), (4, 3), (100, 3), (70, 71)]
    random.Random(3).shuffle(chain)
    found = {tuple(r) for r in connected_components(spark.createDataFrame(chain, "node long, other long")).collect()}
    assert found == {(i, 10) for i in range(11, 61)} | {(4, 3), (100, 3), (71, 70)}
    assert connected_components(spark.createDataFrame([], "node long, other long")).count() == 0
