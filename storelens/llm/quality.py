"""Quality scores from supervised subword embeddings.

Every token is the mean of learned vectors for itself, its character
n-grams and the pair it forms with the token before; a document is the mean
of its tokens, and a softmax layer turns that into class probabilities.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.functions import pandas_udf

from storelens.llm.labelled import labelled_sample

SLOTS = 1 << 14
NGRAMS = (2, 3)
TOKEN_LETTERS = 64  # a longer token is read in stretches of this length
CACHED_TOKENS = 200_000
_REPEAT = crc32(b"<same token again>") % SLOTS
_CHANGE = crc32(b"<another token>") % SLOTS


def tokens(text: str) -> list[str]:
    """Tokens between white space; very long ones in stretches."""
    found = text.split()
    if found and max(map(len, found)) > TOKEN_LETTERS:
        found = [t[i:i + TOKEN_LETTERS] for t in found for i in range(0, len(t), TOKEN_LETTERS)]
    return found


def token_slots(token: str) -> list[int]:
    """Hashed features of one token: the token and its character n-grams."""
    marked = f"<{token}>"
    grams = [marked, *(marked[i:i + n] for n in NGRAMS for i in range(len(marked) - n + 1))]
    return [crc32(g.encode("utf-8", "surrogatepass")) % SLOTS for g in grams]


def document_features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Slots of a text and the share of each in the document's mean vector."""
    found = tokens(text)
    shares: dict[int, float] = defaultdict(float)
    counts: dict[str, int] = defaultdict(int)
    for token in found:
        counts[token] += 1
    for token, n in counts.items():
        slots = token_slots(token)
        for slot in slots:
            shares[slot] += n / len(slots) / len(found)
    if found:
        repeats = sum(a == b for a, b in zip(found, found[1:])) / len(found)
        shares[_REPEAT] += repeats
        shares[_CHANGE] += 1 - repeats
    return np.fromiter(shares, np.int32, len(shares)), np.fromiter(shares.values(), np.float32, len(shares))


@dataclass(frozen=True)
class SubwordClassifier:
    vectors: np.ndarray  # slots x width
    layer: np.ndarray    # width x classes
    bias: np.ndarray     # classes

    def slot_logits(self) -> np.ndarray:
        """What one whole share of each slot adds to the logit of class 1 over class 0."""
        return (self.vectors @ (self.layer[:, 1] - self.layer[:, 0])).astype(np.float64)


def fit(examples: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, width: int = 8, epochs: int = 15,
        batch: int = 64, rate: float = 0.02, seed: int = 11) -> SubwordClassifier:
    """Fit vectors and softmax layer by stochastic gradient steps (Adam), both classes weighing the same.

    Without examples of both classes the vectors stay zero and every score
    is the share of class 1 (one half if there are no examples).
    """
    share = float(labels.mean()) if len(labels) else 0.5
    if share in (0.0, 1.0) or not len(labels):
        prior = min(max(share, 0.01), 0.99)
        return SubwordClassifier(np.zeros((SLOTS, width), np.float32), np.zeros((width, 2), np.float32),
                                 np.log([1 - prior, prior]))
    rng = np.random.default_rng(seed)
    state = [rng.normal(0, 0.1, (SLOTS, width)).astype(np.float32),
             rng.normal(0, 0.5, (width, 2)).astype(np.float32), np.zeros(2, np.float32)]
    first, second = [np.zeros_like(x) for x in state], [np.zeros_like(x) for x in state]
    importance = np.where(labels == 1, 0.5 / share, 0.5 / (1 - share)).astype(np.float32)
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(labels))
        for start in range(0, len(order), batch):
            rows = order[start:start + batch]
            shares = np.zeros((len(rows), SLOTS), np.float32)
            for i, row in enumerate(rows):
                shares[i, examples[row][0]] = examples[row][1]
            vectors, layer, bias = state
            means = shares @ vectors
            logits = means @ layer + bias
            chance = np.exp(logits - logits.max(axis=1, keepdims=True))
            chance /= chance.sum(axis=1, keepdims=True)
            chance[np.arange(len(rows)), labels[rows].astype(int)] -= 1
            error = chance * importance[rows, None] / len(rows)
            gradients = [shares.T @ (error @ layer.T), means.T @ error, error.sum(axis=0)]
            step += 1
            scale = rate * np.sqrt(1 - 0.99 ** step) / (1 - 0.9 ** step)
            for x, g, m, v in zip(state, gradients, first, second):
                m += 0.1 * (g - m)
                v += 0.01 * (g ** 2 - v)
                x -= scale * m / (np.sqrt(v) + 1e-7)
    return SubwordClassifier(*state)


def train(docs: DataFrame, labels: DataFrame, max_examples: int = 2_000, **settings) -> SubwordClassifier:
    """Fit on at most ``max_examples`` labelled documents.

    ``docs`` needs doc_id and text, ``labels`` doc_id and quality (0 or 1).
    """
    @pandas_udf("slots array<int>, shares array<float>")
    def features(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([document_features(t) for t in texts], columns=["slots", "shares"])

    rows = (labelled_sample(docs, labels, "quality", max_examples)
            .select(features("text").alias("f"), "label", F.xxhash64("text").alias("at"))
            .select("f.*", "label", "at").toPandas().sort_values(["at", "label"]))
    examples = [(np.asarray(a, np.int64), np.asarray(b, np.float32)) for a, b in zip(rows["slots"], rows["shares"])]
    return fit(examples, rows["label"].to_numpy(np.float32), **settings)


def quality(docs: DataFrame, model: SubwordClassifier) -> Column:
    """Column with the probability (0 to 1) that the ``text`` of ``docs`` is of good quality.

    Reads whole texts; null counts as empty, and a text without tokens gets
    the score of the bias alone.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model.slot_logits(), float(model.bias[1] - model.bias[0])))

    @pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        slots, bias = shared.value
        weight = slots.tolist()
        known: dict[str, float] = {}

        def logit_of(token: str) -> float:
            if (value := known.get(token)) is None:
                own = token_slots(token)
                known[token] = value = sum([weight[s] for s in own]) / len(own)
            return value

        for texts in batches:
            logits = []
            for text in texts:
                found = tokens(text or "")
                value = bias
                if found:
                    repeats = sum(map(str.__eq__, found, found[1:])) / len(found)
                    value += (sum(map(logit_of, found)) / len(found)
                              + repeats * weight[_REPEAT] + (1 - repeats) * weight[_CHANGE])
                logits.append(value)
                if len(known) > CACHED_TOKENS:
                    known.clear()
            yield pd.Series(1 / (1 + np.exp(-np.clip(np.array(logits, float), -30, 30))))
    return score(docs["text"])
