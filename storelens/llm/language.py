"""Language identification with unigram piece models summed over all segmentations.

Each language has a probability for every piece of a fixed public vocabulary.
The probability of a word is the sum over all ways to cut it into pieces,
found with the forward algorithm; a text multiplies its words.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.functions import pandas_udf

from storelens.llm.labelled import first_of_each

UNDETERMINED = "und"
WORD_START = "▁"
STRETCH = 24          # letters; a longer run of letters is scored in stretches of this length
UNKNOWN_LETTER = 1e-7  # probability of a letter that is no piece, in every language
CACHED_WORDS = 200_000
_HASH_STEP = np.uint64(0x9E3779B97F4A7C15)
_LETTERS = re.compile(r"[^\W\d_]+")


def letter_runs(text: str) -> list[str]:
    """Lower-case runs of letters, very long ones in stretches."""
    words = _LETTERS.findall(text.lower())
    if not all(map(str.isalpha, words)):  # signs such as a superscript two
        words = [w for run in words if (w := "".join(filter(str.isalpha, run)))]
    if words and max(map(len, words)) > STRETCH:
        words = [w[i:i + STRETCH] for w in words for i in range(0, len(w), STRETCH)]
    return words


def _codes(words: list[str]) -> np.ndarray:
    """Code points of equally long words, one row each."""
    raw = "".join(words).encode("utf-32-le", "surrogatepass")
    return np.frombuffer(raw, np.uint32).reshape(len(words), -1).astype(np.uint64)


def _extend(hashes: np.ndarray, codes: np.ndarray) -> np.ndarray:
    mixed = (hashes ^ codes) * _HASH_STEP
    return mixed ^ (mixed >> np.uint64(29))


@dataclass(frozen=True)
class PieceModels:
    languages: list[str]
    hashes: np.ndarray         # of the pieces, sorted
    probabilities: np.ndarray  # pieces x languages, then one row of zeros
    longest: int

    def word_log_probabilities(self, words: list[str]) -> np.ndarray:
        """Log-probability of each word in each language, over all segmentations."""
        result = np.empty((len(words), len(self.languages)))
        marked = [WORD_START + w for w in words]
        lengths = np.fromiter(map(len, marked), np.int64, len(marked))
        for length in np.unique(lengths):
            rows = np.flatnonzero(lengths == length)
            codes = _codes([marked[i] for i in rows])
            forward = np.zeros((length + 1, len(rows), len(self.languages)))
            forward[0] = 1
            for start in range(length):
                hashes = np.zeros(len(rows), np.uint64)
                for end in range(start + 1, min(length, start + self.longest) + 1):
                    hashes = _extend(hashes, codes[:, end - 1])
                    at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
                    known = self.hashes[at] == hashes
                    if known.any():
                        found = np.flatnonzero(known)
                        forward[end, found] += forward[start, found] * self.probabilities[at[found]]
                    if end == start + 1 and not known.all():
                        forward[end, ~known] += forward[start, ~known] * UNKNOWN_LETTER
            result[rows] = np.log(forward[length])
        return result


def train(docs: DataFrame, vocabulary: str, max_examples: int = 2_000, smoothing: float = 0.5) -> PieceModels:
    """Piece probabilities of every language among labelled documents.

    ``docs`` needs doc_id, text and lang; rows without lang teach nothing.
    At most ``max_examples`` documents of every language, chosen by a hash of
    their id, are cut into pieces, so a rare language is learned however large
    the others are. ``vocabulary`` is a sentencepiece model file; its bytes
    travel with the tasks, so executors need no copy of it.
    """
    with open(vocabulary, "rb") as file:
        model = file.read()
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(model)

    def count_pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cutter = sentencepiece.SentencePieceProcessor(model_proto=shared.value)
        for rows in batches:
            for lang, texts in rows.groupby("lang")["text"]:
                words = Counter(w for t in texts for w in letter_runs(t))
                pieces: Counter = Counter()
                for (word, n), cut in zip(words.items(), cutter.encode(list(words), out_type=str, num_threads=1)):
                    for piece in cut:
                        pieces[piece] += n
                yield pd.DataFrame({"lang": lang, "piece": list(pieces), "n": list(pieces.values())})

    chosen = first_of_each(docs.where("lang is not null and doc_id is not null").select("lang", "doc_id"),
                           "lang", max_examples)
    counts = (docs.where("lang is not null and text is not null").select("doc_id", "text", "lang")
              .join(F.broadcast(chosen), ["lang", "doc_id"]).select("text", "lang")
              .mapInPandas(count_pieces, "lang string, piece string, n long")
              .groupBy("lang", "piece").agg(F.sum("n").alias("n")).toPandas())

    cutter = sentencepiece.SentencePieceProcessor(model_proto=model)
    pieces = [cutter.id_to_piece(i) for i in range(cutter.get_piece_size())
              if not (cutter.is_control(i) or cutter.is_unknown(i) or cutter.is_byte(i))]
    hashes = np.zeros(len(pieces), np.uint64)
    lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        for codes in _codes([pieces[i] for i in rows]).T:
            hashes[rows] = _extend(hashes[rows], codes)
    order = np.argsort(hashes)
    languages = sorted(counts["lang"].unique())
    place = {pieces[i]: row for row, i in enumerate(order)}
    table = np.full((len(pieces) + 1, max(len(languages), 1)), smoothing)
    table[-1] = 0
    column = {lang: i for i, lang in enumerate(languages)}
    for lang, piece, n in counts.itertuples(index=False):
        if piece in place:  # byte pieces stand for letters outside the vocabulary
            table[place[piece], column[lang]] += n
    return PieceModels(languages, hashes[order], table / table.sum(axis=0), int(lengths.max()))


def language(docs: DataFrame, models: PieceModels) -> Column:
    """Column with struct (lang_pred, score) for the ``text`` of ``docs``.

    Reads whole texts. ``score`` is the chance (0 to 1) of the predicted
    language against the others, per word. Texts that are null or hold no
    letter are ``und`` with score 0, and so is every text if nothing was
    learned. Of equally likely languages the first by name is given.
    """
    shared = docs.sparkSession.sparkContext.broadcast(models)

    @pandas_udf("lang_pred string, score double")
    def identify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        models = shared.value
        place: dict[str, int] = {}
        table = np.empty((0, len(models.languages)))
        for texts in batches:
            if len(place) > CACHED_WORDS:
                place, table = {}, table[:0]
            answers = []
            for start in range(0, len(texts), 256):
                runs = [letter_runs(t or "") for t in texts.iloc[start:start + 256]]
                new = list({w for words in runs for w in words if w not in place}) if models.languages else []
                if new:
                    place.update(zip(new, range(len(place), len(place) + len(new))))
                    table = np.concatenate([table, models.word_log_probabilities(new)])
                for words in runs:
                    if not words or not models.languages:
                        answers.append((UNDETERMINED, 0.0))
                        continue
                    mean = table[[place[w] for w in words]].mean(axis=0)
                    best = int(mean.argmax())
                    answers.append((models.languages[best], float(1 / np.exp(mean - mean[best]).sum())))
            yield pd.DataFrame(answers, columns=["lang_pred", "score"])
    return identify(docs["text"])
