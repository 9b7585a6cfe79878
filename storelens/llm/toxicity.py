"""Toxicity scores from a factorization machine over hashed terms.

The terms of a document are its words and their openings. Besides a weight
for each term, the model learns a short vector for each, and the product of
two vectors is the weight of that pair of terms occurring together; so an
insult next to a mention of a group can count for more than the two alone.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.functions import pandas_udf

from storelens.llm.labelled import labelled_sample

SLOTS = 1 << 16
OPENINGS = (4, 5)  # letters of a word that also count as a term
CACHED_WORDS = 200_000
_WORD = re.compile(r"[^\W\d_]+")


def word_terms(word: str) -> list[int]:
    """Hashed terms of one lower-case word."""
    terms = {word, *(f"{word[:n]}*" for n in OPENINGS if len(word) >= n)}
    return [crc32(t.encode("utf-8", "surrogatepass")) % SLOTS for t in terms]


def text_terms(text: str) -> np.ndarray:
    """Distinct hashed terms of a text."""
    words = set(_WORD.findall(text.lower()))
    return np.unique(np.fromiter((t for w in words for t in word_terms(w)), np.int64))


@dataclass(frozen=True)
class FactorizationMachine:
    """``bias + sum of weights + sum over pairs of vector products``, as a logit."""

    bias: float
    weights: np.ndarray  # one per slot
    vectors: np.ndarray  # slots x factors

    def logit(self, terms: np.ndarray) -> float:
        chosen = self.vectors[terms]
        pairs = (chosen.sum(axis=0) ** 2 - (chosen ** 2).sum(axis=0)).sum() / 2
        return float(self.bias + self.weights[terms].sum() + pairs)


def telling_terms(examples: list[np.ndarray], labels: np.ndarray, least_z: float) -> np.ndarray:
    """Slots whose share of documents differs between the classes by ``least_z`` standard errors."""
    def document_counts(wanted: int) -> np.ndarray:
        chosen = [e for e, label in zip(examples, labels) if label == wanted]
        return np.bincount(np.concatenate(chosen), minlength=SLOTS)

    clean, toxic = document_counts(0), document_counts(1)
    n_toxic = labels.sum()
    n_clean = len(labels) - n_toxic
    overall = np.clip((clean + toxic) / len(labels), 1e-9, 1 - 1e-9)
    error = np.sqrt(overall * (1 - overall) * (1 / n_clean + 1 / n_toxic))
    return np.flatnonzero((np.abs(toxic / n_toxic - clean / n_clean) >= least_z * error) & (clean + toxic > 2))


def telling_pairs(examples: list[np.ndarray], labels: np.ndarray, least_z: float, terms: int = 2_000,
                  pairs: int = 100) -> np.ndarray:
    """Slots of terms that tell the classes apart only together with another term.

    Of the most frequent ``terms``, those of up to ``pairs`` pairs whose
    covariance differs most between the classes, by ``least_z`` standard
    errors at least. A term that tells by itself makes no pair with neutral ones.
    """
    counts = np.bincount(np.concatenate(examples), minlength=SLOTS)
    frequent = np.argsort(-counts, kind="stable")[:terms]
    frequent = frequent[counts[frequent] > 2]
    classes = [np.stack([np.isin(frequent, e) for e, own in zip(examples, labels) if own == label]).astype(np.float32)
               for label in (0, 1)]
    z = np.zeros((len(frequent), len(frequent)), np.float32)
    for start in range(0, len(frequent), 200):  # a few rows at a time, to save memory
        rows = slice(start, start + 200)
        difference, error = 0.0, 0.0
        for present in classes:
            p, both = present.mean(axis=0), present[:, rows].T @ present / len(present)
            a, b = p[rows, None], p[None, :]
            covariance, one, other = both - a * b, a - both, b - both
            spread = (both * ((1 - a) * (1 - b)) ** 2 + one * ((1 - a) * b) ** 2 + other * (a * (1 - b)) ** 2
                      + (1 - both - one - other) * (a * b) ** 2)
            difference = covariance - difference
            error = error + (spread - covariance ** 2) / len(present)
        z[rows] = np.triu(np.abs(difference) / np.sqrt(np.maximum(error, 1 / len(labels) ** 2)), start + 1)
    strongest = np.argpartition(z, -min(pairs, z.size), axis=None)[-pairs:]
    found = np.unravel_index(strongest[z.ravel()[strongest] >= least_z], z.shape)
    return np.unique(frequent[np.concatenate(found)])


def fit(examples: list[np.ndarray], labels: np.ndarray, factors: int = 4, epochs: int = 40,
        batch: int = 64, rate: float = 0.02, decay: float = 1e-4, least_z: float = 4.5, least_pair_z: float = 12,
        seed: int = 7) -> FactorizationMachine:
    """Fit by stochastic gradient steps with per-weight scaling (Adam).

    Only terms that tell the classes apart, alone (see ``telling_terms``) or
    together with another (see ``telling_pairs``), get weights, so the thousands of neutral terms of a long text add no noise.
    Both classes weigh the same. Without examples of both, every score is
    the share of toxic examples (one half if there are none).
    """
    toxic = float(labels.mean()) if len(labels) else 0.5
    weights, vectors = np.zeros(SLOTS), np.zeros((SLOTS, factors))
    if toxic in (0.0, 1.0) or not len(labels):
        prior = min(max(toxic, 0.01), 0.99)
        return FactorizationMachine(float(np.log(prior / (1 - prior))), weights, vectors)
    active = np.union1d(telling_terms(examples, labels, least_z), telling_pairs(examples, labels, least_pair_z))
    present = np.stack([np.isin(active, e) for e in examples]).astype(np.float32)
    rng = np.random.default_rng(seed)
    table = np.concatenate([np.zeros((len(active), 1)), rng.normal(0, 0.01, (len(active), factors))], axis=1)
    first, second = np.zeros_like(table), np.zeros_like(table)
    bias, step = 0.0, 0
    importance = np.where(labels == 1, 0.5 / toxic, 0.5 / (1 - toxic))
    for _ in range(epochs):
        order = rng.permutation(len(labels))
        for start in range(0, len(order), batch):
            rows = order[start:start + batch]
            x = present[rows]
            sums = x @ table
            logits = bias + sums[:, 0] + (sums[:, 1:] ** 2 - x @ table[:, 1:] ** 2).sum(axis=1) / 2
            error = (1 / (1 + np.exp(-np.clip(logits, -30, 30))) - labels[rows]) * importance[rows] / len(rows)
            sums[:, 0] = 1
            gradient = x.T @ (error[:, None] * sums)
            gradient[:, 1:] -= (x.T @ error)[:, None] * table[:, 1:]
            gradient += decay * table
            step += 1
            first += 0.1 * (gradient - first)
            second += 0.01 * (gradient ** 2 - second)
            table -= rate * np.sqrt(1 - 0.99 ** step) / (1 - 0.9 ** step) * first / (np.sqrt(second) + 1e-6)
            bias -= rate * float(error.sum())
    weights[active], vectors[active] = table[:, 0], table[:, 1:]
    return FactorizationMachine(bias, weights, vectors)


def train(docs: DataFrame, labels: DataFrame, max_examples: int = 6_000, **settings) -> FactorizationMachine:
    """Fit on at most ``max_examples`` labelled documents.

    ``docs`` needs doc_id and text, ``labels`` doc_id and toxic (0 or 1).
    """
    @pandas_udf("array<int>")
    def terms(texts: pd.Series) -> pd.Series:
        return pd.Series([text_terms(t) for t in texts])

    rows = (labelled_sample(docs, labels, "toxic", max_examples)
            .select(terms("text").alias("terms"), "label", F.xxhash64("text").alias("at")).toPandas())
    rows = rows.sort_values(["at", "label"])  # the order in which tasks end does not matter
    return fit([np.asarray(t, np.int64) for t in rows["terms"]], rows["label"].to_numpy(np.float32), **settings)


def toxicity(docs: DataFrame, model: FactorizationMachine) -> Column:
    """Column with the probability (0 to 1) that the ``text`` of ``docs`` is toxic.

    Reads whole texts; null counts as empty, and a text without words gets
    the score of the bias alone. Equal texts get equal scores, other columns
    are ignored, and a table without rows gives none.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        machine = shared.value
        active = (machine.weights != 0) | machine.vectors.any(axis=1)
        known: dict[str, tuple] = {}

        def terms_of(word: str) -> tuple:
            if (terms := known.get(word)) is None:
                known[word] = terms = tuple(t for t in word_terms(word) if active[t])
            return terms

        for texts in batches:
            logits = []
            for text in texts:
                terms = {t for w in set(_WORD.findall((text or "").lower())) for t in terms_of(w)}
                logits.append(machine.logit(np.fromiter(terms, np.int64, len(terms))))
                if len(known) > CACHED_WORDS:
                    known.clear()
            yield pd.Series(1 / (1 + np.exp(-np.clip(np.array(logits, float), -30, 30))))
    return score(docs["text"])
