"""Learned scores: held-out accuracy, exact small cases and odd rows."""

import itertools
import math
import os
import random
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from storelens.llm import language, masked_lm, quality, toxicity
from storelens.llm.labelled import first_of_each, in_fold, labelled_sample
from tests.llm.rows import clashing, documents

ODD = [None, "", "  ", "!?", "12 34", "w" * 200_000, "word " * 50_000, "\ud7ff 😀 é"]


def scores(docs, column):
    return [r[0] for r in docs.orderBy("doc_id").select(column).collect()]


def made_up_text(rng, words, n=40):
    return " ".join(rng.choices(words, k=n))


@pytest.fixture(scope="module")
def neutral():
    rng = random.Random(0)
    return ["".join(rng.choices(["ba", "ke", "ri", "mo", "tu"], k=3)) for _ in range(200)]


def table_of_labels(spark, rows, name):
    return spark.createDataFrame(rows, f"doc_id long, {name} int")


def test_toxicity_learns_that_only_a_pair_of_terms_is_toxic(spark, neutral):
    # Made-up stand-ins: "zorp" (an insult) is toxic only together with "group".
    rng = random.Random(1)
    cases = [random.Random(i).choice([(), ("zorp",), ("group",), ("zorp", "group")]) for i in range(1200)]
    texts = [made_up_text(rng, neutral) + " " + " ".join(c) for c in cases]
    docs = documents(spark, texts)
    labels = table_of_labels(spark, [(i, int(len(c) == 2)) for i, c in enumerate(cases[:900], 1)], "toxic")
    model = toxicity.train(docs, labels)
    found = np.array(scores(docs, toxicity.toxicity(docs, model)))[900:] >= 0.7
    assert (found == [len(c) == 2 for c in cases[900:]]).mean() > 0.97


def test_toxicity_learns_terms_that_tell_nothing_alone(neutral):
    # Made-up stand-ins: "zorp" and "group" are as frequent in toxic as in clean texts; only both or neither is toxic.
    rng = random.Random(2)
    cases = [rng.choice([(), ("zorp",), ("group",), ("zorp", "group")]) for _ in range(1500)]
    examples = [toxicity.text_terms(made_up_text(rng, neutral) + " " + " ".join(c)) for c in cases]
    toxic = np.array([len(c) != 1 for c in cases], np.float32)
    model = toxicity.fit(examples[:1000], toxic[:1000])
    assert np.mean([(model.logit(e) > 0) == t for e, t in zip(examples[1000:], toxic[1000:])]) > 0.97


def test_machine_adds_all_pairs():
    rng = np.random.default_rng(0)
    machine = toxicity.FactorizationMachine(0.3, rng.normal(size=toxicity.SLOTS), rng.normal(size=(toxicity.SLOTS, 4)))
    terms = np.array([3, 99, 1000, 65000])
    pairs = sum(machine.vectors[a] @ machine.vectors[b] for a, b in itertools.combinations(terms, 2))
    assert machine.logit(terms) == pytest.approx(0.3 + machine.weights[terms].sum() + pairs)


def test_quality_recognises_unseen_shouting(spark, neutral):
    rng = random.Random(2)
    good = [made_up_text(rng, neutral) for _ in range(300)]
    bad = [made_up_text(rng, neutral).upper().replace(" ", "!! ") for _ in range(150)]
    repeated = [" ".join(itertools.chain(*([w] * 20 for w in rng.choices(neutral, k=4)))) for _ in range(150)]
    texts = [t for three in zip(good[:150], bad, repeated) for t in three] + good[150:]
    truth = [1, 0, 0] * 150 + [1] * 150
    docs = documents(spark, texts)
    labels = table_of_labels(spark, list(enumerate(truth[:400], 1)), "quality")
    found = np.array(scores(docs, quality.quality(docs, quality.train(docs, labels))))[400:] >= 0.7
    assert (found == np.array(truth[400:], bool)).mean() > 0.97


@pytest.mark.parametrize("operator, label", [(toxicity, "toxic"), (quality, "quality")])
def test_odd_rows_get_scores_between_zero_and_one(spark, operator, label):
    docs = clashing(documents(spark, ODD + ["good words here", "vile words here"] * 5))
    labels = table_of_labels(spark, [(9 + i, i % 2) for i in range(10)] + [(1, None), (999, 1), (None, 1), (10, 0)], label)
    for known in (labels, labels.where(f"{label} = 1"), labels.limit(0)):
        found = scores(docs, getattr(operator, label if label == "quality" else "toxicity")(
            docs, operator.train(docs, known)))
        assert len(found) == 18 and all(0 <= s <= 1 for s in found)
        assert found[0] == found[1]  # null counts as empty
    assert scores(docs.limit(0), getattr(operator, "quality" if label == "quality" else "toxicity")(
        docs.limit(0), operator.train(docs.limit(0), labels))) == []


def test_sample_is_bounded_and_the_same_in_reruns(spark):
    docs = documents(spark, [f"t{i}" for i in range(50)])
    labels = table_of_labels(spark, [(i, i % 2) for i in range(1, 51)] + [(1, 0), (2, 5)], "toxic")
    first = sorted(map(tuple, labelled_sample(docs, labels, "toxic", 20).collect()))
    assert len(first) == 20
    assert first == sorted(map(tuple, labelled_sample(docs.repartition(5), labels.repartition(3), "toxic", 20).collect()))


def test_folds_follow_the_checksum_of_the_id(spark):
    rows = spark.range(40).select("id", in_fold(F.col("id"), 3, 1)).collect()
    assert [r[1] for r in rows] == [crc32(str(r[0]).encode()) % 3 == 1 for r in rows]


@pytest.fixture(scope="module")
def pieces():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "piece_bpe_32k.model")


def test_word_probability_sums_over_all_segmentations():
    names = ["▁", "▁a", "a", "b", "ab", "▁ab", "bab"]
    chances = np.random.default_rng(1).random((len(names), 2))
    hashes = np.zeros(len(names), np.uint64)
    for i, name in enumerate(names):
        for code in language._codes([name])[0]:
            hashes[i:i + 1] = language._extend(hashes[i:i + 1], np.array([code]))
    order = np.argsort(hashes)
    models = language.PieceModels(["x", "y"], hashes[order], np.vstack([chances[order], np.zeros(2)]), 3)
    table = dict(zip(names, chances))

    def total(rest):
        if not rest:
            return np.ones(2)
        unknown = np.full(2, language.UNKNOWN_LETTER)
        return sum(table.get(rest[:n], unknown if n == 1 else np.zeros(2)) * total(rest[n:])
                   for n in range(1, min(3, len(rest)) + 1))

    words = ["a", "b", "abab", "babab", "cab", "aab"]
    assert np.exp(models.word_log_probabilities(words)) == pytest.approx(np.array([total("▁" + w) for w in words]))


def test_a_rare_group_keeps_all_ids_beside_a_large_one(spark):
    ids = spark.range(5_003).selectExpr("id as doc_id", "if(id < 5000, 'common', 'rare') as lang")
    chosen = first_of_each(ids.union(ids), "lang", 50)
    assert chosen.distinct().groupBy("lang").count().orderBy("lang").collect() == [("common", 50), ("rare", 3)]
    least = ids.where("lang = 'common'").orderBy(F.xxhash64("doc_id")).limit(50)
    assert chosen.where("lang = 'common'").join(least, "doc_id").count() == 50
    assert first_of_each(ids.limit(0), "lang", 50).count() == 0


def test_language_of_unseen_sentences_and_odd_texts(spark, pieces):
    english = "the cat and the dog were sleeping under this old tree when some rain began to fall".split()
    german = "die katze und der hund schliefen unter diesem alten baum als etwas regen zu fallen begann".split()
    rng = random.Random(3)
    texts = [made_up_text(rng, words, 12) for _ in range(60) for words in (english, german)]
    taught = documents(spark, texts + ["ignored"], langs=["en", "de"] * 60 + [None])
    models = language.train(taught, pieces)
    assert models.languages == ["de", "en"]
    probes = ["My brother went to the other house with his friends.", "Mein Bruder ging mit seinen Freunden nach Hause.",
              None, "", "12 !?", "x²", "日本", "w" * 100_000, "ß"]
    docs = clashing(documents(spark, probes))
    found = scores(docs, language.language(docs, models))
    assert [r["lang_pred"] for r in found[:5]] == ["en", "de", "und", "und", "und"]
    assert all(r["lang_pred"] in ("de", "en") and 0 < r["score"] <= 1 for r in found[5:])
    assert [r["score"] for r in found[2:5]] == [0, 0, 0]
    nothing = language.train(taught.limit(0), pieces)
    assert [r["lang_pred"] for r in scores(docs, language.language(docs, nothing))] == ["und"] * len(probes)
    assert scores(docs.limit(0), language.language(docs.limit(0), models)) == []


def test_network_gives_probabilities_and_its_gradient_lowers_the_loss():
    network = masked_lm.WindowNetwork.start()
    rng = np.random.default_rng(0)
    network.to_class += rng.normal(0, 0.3, network.to_class.shape).astype(np.float32)
    network.to_word += rng.normal(0, 0.3, network.to_word.shape).astype(np.float32)
    before, after = rng.integers(0, masked_lm.EDGE, (2, masked_lm.REACH)).astype(np.int32)
    middles = [network.log_probabilities(np.concatenate([before, [word], after]).astype(np.int32))[0]
               for word in range(masked_lm.EDGE)]
    assert np.exp(middles).sum() == pytest.approx(1, abs=1e-4)
    line = masked_lm.line_of([np.tile([5, 900, 1500, 700], 200).astype(np.int32)])
    before, past = network.log_probabilities(line).mean(), [np.zeros_like(w) for w in network.weights()]
    for _ in range(10):
        network.learn(line, 0.3, past)
    assert network.log_probabilities(line).mean() > before + 1


def test_every_word_of_a_text_teaches_the_network():
    text = np.arange(600, 609, dtype=np.int32)
    for words in (text, text[:3], text[:1]):
        network = masked_lm.WindowNetwork.start()
        before = network.log_probabilities(masked_lm.line_of([words]))
        network.learn(masked_lm.line_of([words]), 0.3, [np.zeros_like(w) for w in network.weights()])
        assert (network.log_probabilities(masked_lm.line_of([words])) > before).all()


def test_gradient_is_the_slope_of_the_log_probability():
    rng = np.random.default_rng(4)
    line = masked_lm.line_of([rng.integers(0, masked_lm.EDGE, n).astype(np.int32) for n in (5, 1, 9)])
    network = masked_lm.WindowNetwork.start()
    for weights in network.weights():
        weights += rng.normal(0, 0.2, weights.shape).astype(np.float32)
    moved = masked_lm.WindowNetwork.of_flat(network.flat())
    moved.learn(line, 1e-3, [np.full_like(w, 1e4) for w in network.weights()])  # steps in proportion to the gradient
    step = (moved.flat() - network.flat()).astype(float)
    gain = moved.log_probabilities(line).sum() - network.log_probabilities(line).sum()
    # A small step along the gradient gains its squared length, over the size of the step.
    assert gain == pytest.approx((step ** 2).sum() / 1e-5, rel=0.05)


def test_pieces_of_a_line_have_every_word_once():
    texts = [np.full(n, 700 + n, np.int32) for n in (0, 5, 1, 40)]
    line = masked_lm.line_of(texts)
    for words in (1, 7, 1000):
        middles = np.concatenate([p[masked_lm.REACH:-masked_lm.REACH] for p in masked_lm.pieces(line, words)])
        assert (middles[middles != masked_lm.EDGE] == np.concatenate(texts)).all()


def test_texts_are_encoded_once_with_all_that_scoring_needs():
    vocabulary = masked_lm.Vocabulary({"the": 0, "cat": 1}, np.array([600, 7], np.uint16), np.array([0, -1.5]))
    texts = ["The cat saw the cat", None, "", "new new cat"]
    found = masked_lm.encoded(texts, vocabulary, masked_lm.WordPlaces(vocabulary.places))
    saw, new = masked_lm.stand_in("saw"), masked_lm.stand_in("new")
    assert [n.tolist() for some in masked_lm.texts_together(found["numbers"]) for n in some] == [
        [600, 7, saw, 600, 7], [], [], [new, new, 7]]
    assert found["n_words"].tolist() == [5, 0, 0, 3]
    assert found["share_sum"].tolist() == [-3, 0, 0, -1.5]
    assert list(map(dict, map(zip, found["word"], found["times"]))) == [{"saw": 1}, {}, {}, {"new": 2}]


def test_pieces_share_their_largest_arrays():
    network, rng = masked_lm.WindowNetwork.start(), np.random.default_rng(6)
    lines = [masked_lm.line_of([rng.integers(0, masked_lm.EDGE, n).astype(np.int32)]) for n in (900, 20, 900)]
    alone = [masked_lm.WindowNetwork.start().log_probabilities(line) for line in lines]
    first = network.log_probabilities(lines[0])
    room = {of: id(values) for of, values in network.room.items()}
    assert all((a == b).all() for a, b in zip([first, *map(network.log_probabilities, lines[1:])], alone))
    assert room and room == {of: id(values) for of, values in network.room.items()}


def test_likelihood_prefers_texts_in_the_usual_order(spark):
    # Made-up language in which each word is followed by a fixed one.
    cycle = [f"w{i}" for i in range(12)]
    usual = [" ".join(cycle[(s + i) % 12] for i in range(60)) for s in range(12) for _ in range(25)]
    rng = random.Random(5)
    shuffled = [" ".join(rng.sample(t.split(), 60)) for t in usual[::30]]
    texts = usual + shuffled + ODD
    rows = masked_lm.pseudo_likelihood(clashing(documents(spark, texts)), rounds=[1] * 6).orderBy("doc_id").collect()
    assert [r["n_words"] for r in rows] == [len((t or "").split()) for t in texts]
    means = [r["mean_log_likelihood"] for r in rows]
    assert min(means[:300]) > max(means[300:310]) + 0.5
    assert [(r["log_likelihood"], r["mean_log_likelihood"]) for r in rows[310:313]] == [(0, None)] * 3
    assert all(math.isfinite(r["log_likelihood"]) and r["log_likelihood"] <= 0 for r in rows)


@pytest.mark.parametrize("known_shares", [masked_lm.KNOWN_SHARES, 0, 1])
def test_rare_words_of_one_stand_in_differ_by_their_frequency(spark, known_shares):
    first = "rare0"
    second = next(w for w in (f"rare{i}" for i in itertools.count(1))
                  if crc32(w.encode()) % masked_lm.RARE == crc32(first.encode()) % masked_lm.RARE)
    frequent = " ".join(f"w{i}" for i in range(masked_lm.EDGE - masked_lm.RARE))
    texts = [frequent] * 9 + [f"w1 w2 {first} w3"] * 7 + [f"w1 w2 {second} w3"]
    docs = documents(spark, texts).withColumn("doc_id", F.when(F.col("doc_id") > 9, F.col("doc_id")))
    found = masked_lm.pseudo_likelihood(docs, known_shares).where("n_words = 4").orderBy("doc_id").collect()
    assert len(found) == 8
    assert found[0]["log_likelihood"] - found[7]["log_likelihood"] == pytest.approx(math.log(7), abs=1e-4)


def test_likelihood_of_no_rows(spark):
    assert masked_lm.pseudo_likelihood(documents(spark, [])).count() == 0


def test_sums_do_not_depend_on_which_texts_are_scored_together():
    rng = np.random.default_rng(2)
    network = masked_lm.WindowNetwork.start()
    network.to_class += rng.normal(0, 0.3, network.to_class.shape).astype(np.float32)
    texts = [rng.integers(0, masked_lm.EDGE, n).astype(np.int32) for n in (0, 5, 0, 40_000, 1, 0)]
    alone = [masked_lm.text_sums(network, [t])[0] for t in texts]
    assert masked_lm.text_sums(network, texts) == pytest.approx(alone, rel=1e-5)
