"""Documents scored by a masked language model: how predictable is each word from both sides?

A small network reads the words around a gap and gives probabilities for the
word in it. It learns from every word of every document. The network knows frequent words by themselves and all others by
shared stand-ins; the share that a word has in its stand-in, counted over all
documents, completes its probability. The log-probabilities of all words of a
document, each predicted from its own neighbours, add up to its
pseudo-log-likelihood.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from itertools import chain, pairwise
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.functions import pandas_udf

from storelens.llm.stored import stored

WINDOW = (-3, -2, -1, 1, 2, 3)   # places of the words read, seen from the gap
WIDTH = 16
CLASSES, CLASS_WORDS = 64, 32    # a word is predicted as a class, then a word of that class
RARE = 512                       # hashed stand-ins for all words outside the vocabulary
EDGE = CLASSES * CLASS_WORDS     # stands beyond either end of a text
SLICE = 4096                     # weights averaged in one group
REACH = max(WINDOW)
_BATCH = 2048                    # words learned from at once
_SCORED = 1 << 13                # words scored at once
KNOWN_SHARES = 200_000           # rarer words whose shares every task knows
REMEMBERED = 400_000             # other words whose stand-ins a task keeps
TOGETHER = 64                    # texts worked on at once


def word_counts(docs: DataFrame) -> DataFrame:
    """How often each word occurs in all of ``docs``: word, n."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter = Counter()
        for rows in batches:
            for text in rows["text"]:
                counts.update(split(text))
                if len(counts) > 500_000:
                    yield pd.DataFrame(list(counts.items()), columns=["word", "n"])
                    counts.clear()
        yield pd.DataFrame(list(counts.items()), columns=["word", "n"])

    return stored(docs.select("text").mapInPandas(count, "word string, n long")
                  .groupBy("word").agg(F.sum("n").alias("n")), "word_counts")


def most_frequent(counts: DataFrame, words: int) -> list[tuple[str, int]]:
    """The ``words`` most frequent words of ``counts`` and how often they occur."""
    # Counts fall into a few hundred steps; only words of the leading steps are sorted.
    step = F.floor(F.log2("n") * 16)
    least, found = None, 0
    for row in counts.groupBy(step.alias("step")).agg(F.count("*").alias("words")).orderBy(F.desc("step")).collect():
        least, found = row["step"], found + row["words"]
        if found >= words:
            break
    top = counts.where(step >= least).orderBy(F.desc("n"), "word").limit(words)
    # Stored first, so that executors and not the driver merge the leading words of all tasks.
    return [tuple(row) for row in stored(top, "frequent_words").orderBy(F.desc("n"), "word").collect()]


def stand_in(word: str) -> int:
    """Number that a word outside the vocabulary shares with others."""
    return crc32(word.encode("utf-8", "surrogatepass")) % RARE


@dataclass
class Vocabulary:
    """What tasks know of all words: frequent ones by themselves, rare ones by their log-share in their stand-in.

    A word is looked up once, for its place in both arrays.
    """

    places: dict[str, int]
    numbers: np.ndarray      # what the network knows each word by
    log_shares: np.ndarray   # 0 for frequent words

    @classmethod
    def of(cls, counts: DataFrame, known_shares: int = KNOWN_SHARES) -> tuple[Vocabulary, DataFrame]:
        """The vocabulary, and a table (word, log_share) of all words whose share it lacks.

        Neighbours in frequency get the same class, so classes are balanced.
        """
        top = most_frequent(counts, EDGE - RARE + known_shares)
        frequent, known = top[:EDGE - RARE], top[EDGE - RARE:]
        places = counts.withColumn("stand_in", F.crc32(F.encode("word", "UTF-8")) % RARE)
        sums = dict.fromkeys(range(RARE), 0) | {
            row["stand_in"]: row["total"] for row in places.groupBy("stand_in").agg(F.sum("n").alias("total")).collect()}
        for word, n in frequent:
            sums[stand_in(word)] -= n
        stand_ins = [stand_in(word) for word, _ in known]
        log_shares = [float(np.log(n / sums[number])) for (_, n), number in zip(known, stand_ins)]
        totals = F.create_map(*[F.lit(v) for pair in sums.items() for v in pair])
        # Words as frequent as the last known one may be in both; those that are known are not looked up.
        rest = places.where(F.col("n") <= (top[-1][1] if len(top) == EDGE - RARE + known_shares else 0))
        share = F.try_divide("n", totals[F.col("stand_in")])
        return cls({word: i for i, (word, _) in enumerate(top)},
                   np.array([*range(RARE, RARE + len(frequent)), *stand_ins], np.uint16),
                   np.array([0.0] * len(frequent) + log_shares)), rest.select("word", F.log(share).alias("log_share"))


def split(text: str | None) -> list[str]:
    return (text or "").lower().split()


class WordPlaces(dict):
    """Places of the words of a vocabulary; for all others, the stand-in ``s`` as ``~s``, which is negative.

    Hashed words are remembered for a while; long ones are not, so memory stays bounded.
    """

    def __init__(self, known: dict[str, int]):
        super().__init__(known)
        self.known = known

    def __missing__(self, word: str) -> int:
        place = ~stand_in(word)
        if len(word) <= 32:
            if len(self) > len(self.known) + REMEMBERED:
                self.clear()
                self.update(self.known)
            self[word] = place
        return place


def encoded(texts: Sequence[str | None], vocabulary: Vocabulary, places: WordPlaces) -> pd.DataFrame:
    """The words of each text as the network knows them, and what completes their probabilities.

    numbers: two bytes a word; share_sum: log-shares of all words of the
    vocabulary; word, times: the other words, whose shares are not known here.
    """
    words = [split(text) for text in texts]
    ends = np.cumsum([0, *map(len, words)])
    line = list(chain.from_iterable(words))
    found = np.fromiter(map(places.__getitem__, line), np.int32, len(line))
    numbers, log_shares = (~found).astype(np.uint16), np.zeros(len(line))
    known = found >= 0
    numbers[known], log_shares[known] = vocabulary.numbers[found[known]], vocabulary.log_shares[found[known]]
    text_of = np.repeat(np.arange(len(words)), np.diff(ends))
    at = np.flatnonzero(~known)
    rest, rest_ends = [line[i] for i in at.tolist()], np.searchsorted(at, ends).tolist()
    others = [Counter(rest[a:b]) for a, b in pairwise(rest_ends)]
    return pd.DataFrame({
        "n_words": np.diff(ends), "numbers": [numbers[a:b].tobytes() for a, b in pairwise(ends.tolist())],
        "share_sum": np.bincount(text_of, log_shares, len(words)),
        "word": [list(o) for o in others], "times": [list(o.values()) for o in others]})


def encoded_documents(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``docs`` with their words as numbers, stored: training and scoring both read these instead of the texts.

    Rows are numbered, since ids may repeat or be missing.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    @pandas_udf("n_words long, numbers binary, share_sum double, word array<string>, times array<long>")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        places = WordPlaces(shared.value.places)
        for texts in batches:
            yield pd.concat([encoded(texts.iloc[start:start + TOGETHER], shared.value, places)
                             for start in range(0, max(len(texts), 1), TOGETHER)])

    return stored(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.xxhash64("text").alias("text_hash"),
                              encode("text").alias("e")).select("row", "doc_id", "text_hash", "e.*"), "encoded_documents")


def texts_together(numbers: pd.Series) -> Iterator[list[np.ndarray]]:
    """Encoded texts, a few at a time."""
    for start in range(0, len(numbers), TOGETHER):
        yield [np.frombuffer(text, np.uint16) for text in numbers.iloc[start:start + TOGETHER]]


def line_of(texts: list[np.ndarray]) -> np.ndarray:
    """All texts in a row, with so many edges around each that no window reaches another text."""
    edge = np.full(REACH, EDGE, np.int32)
    return np.concatenate([edge, *[part for text in texts for part in (text, edge)]])


def pieces(line: np.ndarray, words: int) -> Iterator[np.ndarray]:
    """``line`` in pieces that together have each word once, with its neighbours."""
    for start in range(REACH, len(line) - REACH, words):
        yield line[start - REACH:start + words + REACH]


@dataclass
class WindowNetwork:
    """``tanh`` of a weighted sum of neighbour vectors, then two softmax layers."""

    vectors: np.ndarray      # words and edge x WIDTH
    places: np.ndarray       # window places x WIDTH
    to_class: np.ndarray     # WIDTH + 1 x CLASSES
    to_word: np.ndarray      # CLASSES x WIDTH + 1 x CLASS_WORDS
    room: dict[str, np.ndarray] = field(default_factory=dict, repr=False)

    SHAPES = ((EDGE + 1, WIDTH), (len(WINDOW), WIDTH), (WIDTH + 1, CLASSES), (CLASSES, WIDTH + 1, CLASS_WORDS))

    @classmethod
    def start(cls, seed: int = 3) -> WindowNetwork:
        rng = np.random.default_rng(seed)
        vectors, places, to_class, to_word = cls.SHAPES
        return cls(rng.normal(0, 0.3, vectors).astype(np.float32), np.ones(places, np.float32) / 2,
                   np.zeros(to_class, np.float32), np.zeros(to_word, np.float32))

    def weights(self) -> list[np.ndarray]:
        return [self.vectors, self.places, self.to_class, self.to_word]

    def flat(self) -> np.ndarray:
        return np.concatenate([w.ravel() for w in self.weights()])

    @classmethod
    def of_flat(cls, flat: np.ndarray) -> WindowNetwork:
        ends = np.cumsum([int(np.prod(s)) for s in cls.SHAPES])
        return cls(*[part.reshape(shape).astype(np.float32)
                     for part, shape in zip(np.split(flat[:ends[-1]], ends[:-1]), cls.SHAPES)])

    def logits(self, of: str, words: int, width: int) -> np.ndarray:
        """Room for ``width`` values a word, used again for each piece: fresh memory costs more than filling it."""
        if len(self.room.get(of, ())) < words:
            self.room[of] = np.empty((words, width), np.float32)
        return self.room[of][:words]

    def hidden(self, near: np.ndarray) -> np.ndarray:
        """``tanh`` of the weighted neighbours of each word; ``near`` has a column for each word of a whole piece."""
        total = np.zeros((WIDTH, near.shape[1] - 2 * REACH), np.float32)
        part = np.empty_like(total)
        for at, place in zip(WINDOW, self.places):
            total += np.multiply(near[:, _seen_from_gaps(at, near.shape[1])], place[:, None], out=part)
        return np.tanh(total, out=total).T

    def inputs(self, near: np.ndarray, order: np.ndarray) -> np.ndarray:
        """Hidden values in the given order, and a constant."""
        inputs = np.ones((len(order), WIDTH + 1), np.float32)
        inputs[:, :WIDTH] = np.ascontiguousarray(self.hidden(near)).take(order, axis=0)
        return inputs

    def log_probabilities(self, piece: np.ndarray) -> np.ndarray:
        """Log-probability of each word of a piece given the words around it; 0 for edges."""
        words = piece[REACH:-REACH]
        order, parts = _by_class(words)
        hidden = self.inputs(np.ascontiguousarray(self.vectors.take(piece, axis=0).T), order)
        groups, members = np.divmod(words[order], CLASS_WORDS)
        logits = self.logits("words", len(order), CLASS_WORDS)
        for a, b in parts:
            np.matmul(hidden[a:b], self.to_word[groups[a]], out=logits[a:b])
        of_class = np.matmul(hidden, self.to_class, out=self.logits("classes", len(order), CLASSES))
        result = np.zeros(len(words))
        result[order] = _log_softmax_at(of_class, groups) + _log_softmax_at(logits, members)
        return result

    def learn(self, piece: np.ndarray, rate: float, past: list[np.ndarray]) -> None:
        """One gradient step over all words of a piece.

        ``past`` holds the squared gradients so far of each of the weights;
        the more a weight has moved, the smaller its steps.
        """
        order, parts = _by_class(piece[REACH:-REACH])
        if not len(order):
            return
        near = self.vectors.take(piece, axis=0)
        columns = np.ascontiguousarray(near.T)  # long rows are much faster to add up than short ones
        hidden = self.inputs(columns, order)
        groups, members = np.divmod(piece[REACH:-REACH][order], CLASS_WORDS)
        each = np.arange(len(order))
        class_error = _softmax(np.matmul(hidden, self.to_class, out=self.logits("classes", len(order), CLASSES)))
        class_error.ravel()[each * CLASSES + groups] -= 1
        word_error = self.logits("words", len(order), CLASS_WORDS)
        own = [(slice(a, b), int(groups[a])) for a, b in parts]
        for those, group in own:
            np.dot(hidden[those], self.to_word[group], out=word_error[those])
        word_error = _softmax(word_error)
        word_error.ravel()[each * CLASS_WORDS + members] -= 1
        back, to_word = np.empty_like(hidden), np.zeros_like(self.to_word)
        for those, group in own:
            np.dot(word_error[those], self.to_word[group].T, out=back[those])
            np.dot(hidden[those].T, word_error[those], out=to_word[group])
        back += class_error @ self.to_class.T
        back *= 1 - hidden * hidden
        at_gaps = np.zeros((len(piece) - 2 * REACH, WIDTH), np.float32)
        at_gaps[order] = back[:, :WIDTH]
        gap_columns = np.ascontiguousarray(at_gaps.T)
        to_near, places, part = np.zeros_like(columns), np.empty_like(self.places), np.empty_like(gap_columns)
        for i, at in enumerate(WINDOW):
            those = _seen_from_gaps(at, len(piece))
            places[i] = np.einsum("nw,nw->w", near[those], at_gaps)
            to_near[:, those] += np.multiply(gap_columns, self.places[i][:, None], out=part)
        gradients = [_sums_by_word(piece, to_near), places, hidden.T @ class_error, to_word]
        for weights, gradient, squares in zip(self.weights(), gradients, past):
            step = gradient * gradient
            squares += step
            np.sqrt(np.add(squares, 1, out=step), out=step)
            gradient *= np.float32(rate)
            weights -= np.divide(gradient, step, out=step)


def _seen_from_gaps(at: int, words: int) -> slice:
    """The neighbours at place ``at`` of all gaps of a piece with so many words."""
    return slice(REACH + at, words - REACH + at)


def _by_class(words: np.ndarray) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """Places of all words but edges, ordered by class, and where each class starts and ends."""
    groups = (words // CLASS_WORDS).astype(np.uint8)
    order = np.argsort(groups, kind="stable")[:np.count_nonzero(words != EDGE)]  # edges come last
    return order, _runs(groups[order])


def _runs(ordered: np.ndarray) -> list[tuple[int, int]]:
    """Start and end of each run of equal values."""
    edges = [0, *(np.flatnonzero(ordered[1:] != ordered[:-1]) + 1).tolist(), len(ordered)]
    return list(zip(edges, edges[1:])) if len(ordered) else []


def _sums_by_word(words: np.ndarray, changes: np.ndarray) -> np.ndarray:
    """The sum of all changes to the vector of each word; ``changes`` has a column for each of ``words``."""
    order = np.argsort(words.astype(np.uint16), kind="stable")
    ordered = words[order]
    starts = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
    sums = np.zeros((EDGE + 1, WIDTH), np.float32)
    sums[ordered[starts]] = np.add.reduceat(changes[:, order], starts, axis=1).T
    return sums


def _tame(logits: np.ndarray) -> np.ndarray:
    """``logits``, lowered in place where an exponential could overflow or vanish."""
    if max(logits.max(initial=0), -logits.min(initial=0)) > 60:
        logits -= logits.max(axis=1, keepdims=True)
    return logits


def _softmax(logits: np.ndarray) -> np.ndarray:
    """Replaces ``logits`` by probabilities."""
    np.exp(_tame(logits), out=logits)
    logits /= logits @ np.ones((logits.shape[1], 1), np.float32)
    return logits


def _log_softmax_at(logits: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    picked = _tame(logits)[np.arange(len(chosen)), chosen].astype(np.float64)
    return picked - np.log(np.exp(logits, out=logits) @ np.ones(logits.shape[1], np.float32))


def train(docs: DataFrame, rounds: Sequence[int] = (16, 1), rate: float = 0.3) -> WindowNetwork:
    """Train on every word of all encoded documents.

    In each round every task walks through its documents from the common
    weights, and the results are averaged, weighted by the words seen. The
    averages are formed in slices, so no task gathers whole networks. Each of
    ``rounds`` takes one in so many documents, by a hash of the text: first a
    few, from which all tasks get a common start, at last every one.
    """
    context = docs.sparkSession.sparkContext
    network = WindowNetwork.start()
    slices = -(-len(network.flat()) // SLICE)
    for one_in in rounds:
        shared = context.broadcast(network.flat())

        def walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            flat = shared.value
            own, seen = WindowNetwork.of_flat(flat), 0
            past = [np.zeros_like(w) for w in own.weights()]
            for rows in batches:
                for texts in texts_together(rows["numbers"]):
                    for piece in pieces(line_of(texts), _BATCH):
                        own.learn(piece, rate, past)
                    seen += sum(map(len, texts))
            if seen:
                padded = np.zeros(slices * SLICE)
                padded[:len(flat)] = own.flat()
                yield pd.DataFrame({"slice": np.arange(slices), "weights": list(padded.reshape(slices, SLICE)),
                                    "seen": float(seen)})

        chosen = docs.where(F.pmod("text_hash", F.lit(one_in)) == 0)
        parts = (chosen.select("numbers").mapInPandas(walk, "slice int, weights array<double>, seen double")
                 .groupBy("slice").agg(Summarizer.mean(array_to_vector("weights"), F.col("seen")).alias("mean"))
                 .select("slice", vector_to_array("mean").alias("mean")).collect())
        if parts:
            flat = np.concatenate([row["mean"] for row in sorted(parts)])
            network = WindowNetwork.of_flat(flat)
    return network


def text_sums(network: WindowNetwork, texts: list[np.ndarray]) -> np.ndarray:
    """Summed log-probability of all words of each text."""
    running = np.concatenate([[0.0], *map(network.log_probabilities, pieces(line_of(texts), _SCORED))]).cumsum()
    ends = np.cumsum([len(t) + REACH for t in texts]) - REACH
    return running[ends] - running[ends - [len(t) for t in texts]]


def pseudo_likelihood(docs: DataFrame, known_shares: int = KNOWN_SHARES, **settings) -> DataFrame:
    """Pseudo-log-likelihood of every document under a model trained on all of them.

    ``docs`` needs doc_id and text; other columns are ignored. Returns one
    row per input row: doc_id, n_words, log_likelihood (sum of the
    log-probabilities of all words, each given its neighbours on both
    sides) and mean_log_likelihood (per word). Null and empty texts have no
    words, sum 0 and a null mean. Repeated rows count again in training.
    ``settings`` are those of ``train``.
    """
    vocabulary, other_shares = Vocabulary.of(word_counts(docs), known_shares)
    texts = encoded_documents(docs, vocabulary)
    shared = docs.sparkSession.sparkContext.broadcast(train(texts, **settings).flat().astype(np.float32))

    @pandas_udf("double")
    def network_sum(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        network = WindowNetwork.of_flat(shared.value)
        for numbers in batches:
            yield pd.Series(np.concatenate([[], *(text_sums(network, some) for some in texts_together(numbers))]))

    rows = stored(texts.select("row", "doc_id", "n_words", (F.col("share_sum") + network_sum("numbers")).alias("known_sum")),
                  "network_scores")
    # Tasks know the shares of all words but the rarest, so few words are left for this join.
    shares = (texts.select("row", F.inline(F.arrays_zip("word", "times"))).join(other_shares, "word")
              .groupBy("row").agg(F.sum(F.col("times") * F.col("log_share")).alias("other_sum")))
    total = F.col("known_sum") + F.coalesce("other_sum", F.lit(0.0))
    return rows.join(shares, "row", "left").select(
        "doc_id", "n_words", total.alias("log_likelihood"),
        F.when(F.col("n_words") > 0, total / F.col("n_words")).alias("mean_log_likelihood"))
