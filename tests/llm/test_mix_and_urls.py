"""Source mixing and URL verdicts against plain versions."""

import itertools
import math
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from storelens.llm.source_mix import mixed, source_mix, source_targets, word_count
from storelens.llm.url_filter import ALLOW, BLOCK, Rule, character_ratios, host_of, judged_urls, mean_ratios, path_of
from tests.llm.rows import clashing, documents


def plain_targets(sizes, weights=(5, 2, 1), most=3.0):
    """Share the total by weight, again and again, until no source is above its bound."""
    names = sorted((s for s in sizes if s is not None), key=lambda s: [ord(c) for c in s])
    names += [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    total, capped = sum(sizes.values()), {}
    while True:
        free = [s for s in names if s not in capped]
        level = (total - sum(capped.values())) / sum(weight[s] for s in free) if free else 0
        over = {s: most * sizes[s] for s in free if level * weight[s] > most * sizes[s]}
        if not over:
            return capped | {s: level * weight[s] for s in free}
        capped |= over


@pytest.mark.parametrize("sizes", [
    {"a": 10, "b": 500, "c": 40, "d": 7, None: 90, "é": 3, "Z": 1000},
    {"a": 10, None: 0}, {"only": 12}, {"a": 1, "b": 1, "c": 10_000, "": 2}, {"a": 0, "b": 0}])
def test_targets_equal_repeated_sharing(spark, sizes):
    table = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    found = {r["source"]: r["target"] for r in source_targets(table, (5, 2, 1), 3.0).collect()}
    assert found == pytest.approx(plain_targets(sizes))


def test_word_count_splits_at_ascii_white_space_only(spark):
    texts = [None, "", " \n", "a", " a\u00a0b c\td\x0be\x0cf\rg\n", "é\u2003x"]
    got = [r[0] for r in documents(spark, texts).orderBy("doc_id").select(word_count(F.col("text"))).collect()]
    assert got == [len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for t in texts]


def test_mix_comes_near_its_targets_and_reruns_agree(spark):
    texts = ["w " * (1 + i % 7) for i in range(3000)] + [None, ""]
    sources = [["a", "b", "b", "b", None][i % 5] for i in range(3000)] + ["a", "empty"]
    docs = clashing(documents(spark, texts, sources=sources))
    plan = source_mix(docs).selectExpr("doc.doc_id", "doc.source", "size", "source_size", "target", "copies")
    rows = plan.collect()
    assert sorted(map(str, rows)) == sorted(map(str, source_mix(docs.repartition(7)).selectExpr(
        "doc.doc_id", "doc.source", "size", "source_size", "target", "copies").collect()))
    assert len(rows) == 3002
    for source in ("a", "b", None):
        own = [r for r in rows if r["source"] == source]
        rate = own[0]["target"] / own[0]["source_size"]
        assert {r["copies"] for r in own} <= {math.floor(rate), math.ceil(rate)} and rate <= 3
        assert sum(r["size"] * r["copies"] for r in own) == pytest.approx(own[0]["target"], rel=0.08)
    copies = {r["doc_id"]: r["copies"] for r in rows}
    mix = mixed(docs)
    assert mix.columns == docs.columns
    assert {r["doc_id"]: r["count"] for r in mix.groupBy("doc_id").count().collect()} == {
        i: n for i, n in copies.items() if n}


def test_mix_of_no_rows(spark):
    assert source_mix(documents(spark, [])).count() == 0


URLS = ["https://Www.Example.ORG/a/b?x=/c#d", "http://h.com", "http://h.com?q=/x", "no scheme/com", None, "",
        "a://b://c/d", "HTTP://x.org#y/z", "https://u.com/fr/1\n/2"]


def test_host_and_path(spark):
    def plain(url):
        rest = (url or "").partition("://")[2]
        host = re.match(r"[^/?#]*", rest)[0]
        return host.lower(), re.match(r"[^?#]*", rest[len(host):])[0]
    got = spark.createDataFrame([(u,) for u in URLS], "url string").select(
        host_of(F.col("url")), path_of(F.col("url"))).collect()
    assert [tuple(r) for r in got] == [plain(u) for u in URLS]


RULES = [Rule("org", "/", ALLOW), Rule("example.org", "/es/", BLOCK), Rule("com", "/de/", BLOCK),
         Rule("com", "/fr/", ALLOW)]


def test_longest_rule_wins_and_covers_subdomains_only(spark):
    urls = {"http://a.example.org/es/1": ("example.org/es/", BLOCK), "http://example.org/es": ("org/", ALLOW),
            "http://notexample.org/es/1": ("org/", ALLOW), "http://org/": ("org/", ALLOW),
            "http://x.com/de/": ("com/de/", BLOCK), "http://x.com/fr/a": ("com/fr/", ALLOW), "http://xorg/": None,
            "http://x.org": None}
    pages = clashing(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"))
    for row in judged_urls(pages, RULES).collect():
        expected = list(urls.values())[row["page_id"]]
        assert (row["rule"], row["verdict"]) == expected if expected else row["rule"] is None


def test_models_judge_urls_without_a_rule_by_their_likeness(spark):
    # Made-up hosts: accepted ones speak of gardens, rejected ones of casinos.
    urls = [f"http://garden{i % 7}.org/roses/{i}" for i in range(300)]
    urls += [f"http://casino{i % 7}.com/de/jackpot/{i}" for i in range(300)]
    probes = ["http://garden9.net/roses/5", "http://casino9.net/jackpot/5", None, "", "nothing", "x" * 5000]
    pages = spark.createDataFrame(list(enumerate(probes + urls)), "page_id long, url string")
    found = {r["page_id"]: r for r in judged_urls(pages, RULES).collect()}
    assert len(found) == len(urls) + len(probes)
    assert (found[0]["verdict"], found[1]["verdict"]) == (ALLOW, BLOCK)
    assert all(found[i]["verdict"] in (ALLOW, BLOCK) and found[i]["host"] == "" for i in range(2, 6))


def test_without_examples_all_urls_are_allowed(spark):
    pages = spark.createDataFrame([(1, "http://a.net/"), (1, "http://a.net/"), (2, None)], "page_id long, url string")
    assert [r["verdict"] for r in judged_urls(pages, RULES).collect()] == [ALLOW] * 3
    assert judged_urls(pages.limit(0), RULES).count() == 0


def plain_scores(taught, texts, smoothing=0.1, alphabet=128, least=5):
    """Mean log-ratio per character by counting every sequence in a dictionary."""
    def sequences(text):
        text = "   " + text
        return [[text[at - n + 1:at + 1] for n in range(1, 5)] for at in range(3, len(text))]

    counts, contexts = defaultdict(lambda: [0, 0]), defaultdict(lambda: [0, 0])
    for text, accepted in taught:
        for ending in itertools.chain(*sequences(text)):
            counts[ending][not accepted] += 1
            contexts[len(ending), ending[:-1]][not accepted] += 1

    def ratio(endings):
        known = [e for e in endings if sum(counts.get(e, (0,))) >= least]
        if not known:
            return 0
        good, bad = ((n + smoothing) / (of + smoothing * alphabet)
                     for n, of in zip(counts[known[-1]], contexts[len(known[-1]), known[-1][:-1]]))
        return math.log(good / bad)

    return [sum(map(ratio, sequences(t))) / max(len(t), 1) for t in texts]


@pytest.mark.parametrize("common", [20_000, 3])
def test_scores_equal_a_plain_model(spark, common):
    rng = random.Random(3)
    taught = [("".join(rng.choices("abc/." if good else "bcd/?", k=rng.randrange(30))), good) for good in (True, False) * 60]
    texts = [t for t, _ in taught[:40]] + ["", "zz", "a?b", "a?c", "abcd" * 500, "é😀a"]
    ratios = character_ratios(spark.createDataFrame([("   " + t, good) for t, good in taught], "text string, accepted boolean"))
    rows = spark.createDataFrame([(i, "   " + t) for i, t in enumerate(texts)], "row long, text string")
    found = {r["row"]: r["score"] for r in mean_ratios(rows, ratios, common).collect()}
    assert [found.get(i, 0) for i in range(len(texts))] == pytest.approx(plain_scores(taught, texts))
    assert found[42] != found[43]  # differ only after the question mark
