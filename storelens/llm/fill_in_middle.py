"""Documents rearranged for training a model to fill in the middle.

A text is cut at two random places into prefix, middle and suffix, and the
middle moves to the end. Every byte of a text has a class (space, line end,
start of a word, ...), and a wavelet matrix over the classes counts how many
characters, words or lines begin before any byte. Bisection on these counts
finds the byte at which a given unit begins, without splitting the text.
"""

from __future__ import annotations

from bisect import bisect_left

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.functions import pandas_udf

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"

# Classes of bytes. The first bit tells whether a character begins, the second whether it belongs to a word.
_INNER, _SPACE, _LINE_END, _IN_WORD, _WORD_START = 0b000, 0b100, 0b101, 0b110, 0b111
#: Class, and how many of its leading bits a byte must share to begin the unit.
UNITS = {"character": (_SPACE, 1), "word": (_WORD_START, 3)}

_BLOCK = 512
_CLASS_OF_BYTE = np.full(256, _IN_WORD, np.uint8)
_CLASS_OF_BYTE[0x80:0xC0] = _INNER  # the later bytes of a UTF-8 character
_CLASS_OF_BYTE[[*range(0x09, 0x0E), 0x20]] = _SPACE
_CLASS_OF_BYTE[0x0A] = _LINE_END


def byte_classes(text: bytes) -> np.ndarray:
    """Class of every byte of a UTF-8 text; ASCII white space separates words."""
    classes = _CLASS_OF_BYTE[np.frombuffer(text, np.uint8)]
    space = (classes & 0b110) == _SPACE
    starts = (classes == _IN_WORD) & np.concatenate([[True], space[:-1]])[:len(classes)]
    classes[starts] = _WORD_START
    return classes


class WaveletMatrix:
    """Counts symbols that share leading bits in any prefix of a sequence."""

    def __init__(self, symbols: np.ndarray, bits: int = 3):
        self.bits, self.levels = bits, []
        for shift in reversed(range(bits)):
            ones = (symbols >> shift & 1).astype(bool)
            # Ones before each block; those within it are counted when asked for.
            blocks = np.add.reduceat(ones, np.arange(0, len(ones), _BLOCK), dtype=np.int64) if len(ones) else []
            self.levels.append((ones, [0, *np.cumsum(blocks).tolist()]))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def _ones(self, level: int, end: int) -> int:
        ones, before = self.levels[level]
        block = end // _BLOCK
        return before[block] + int(np.count_nonzero(ones[block * _BLOCK:end]))

    def rank(self, symbol: int, end: int, depth: int) -> int:
        """How many of the first ``end`` symbols share the first ``depth`` bits of ``symbol``."""
        start = 0
        for level in range(depth):
            low, high = self._ones(level, start), self._ones(level, end)
            if symbol >> (self.bits - 1 - level) & 1:
                ones, before = self.levels[level]
                zeros = len(ones) - before[-1]
                start, end = zeros + low, zeros + high
            else:
                start, end = start - low, end - high
        return end - start


def cut_points(text: bytes, first: int, second: int, unit: str) -> tuple[int, int, int]:
    """Number of units, and the bytes at which two random cuts fall.

    Each cut leaves between none and all units before it, by the remainder of
    its random number; the smaller one comes first.
    """
    matrix = WaveletMatrix(byte_classes(text))
    symbol, depth = UNITS[unit]

    def begun(end: int) -> int:
        return matrix.rank(symbol, end, depth)

    n = begun(len(text))

    def byte_after(units: int) -> int:
        if units in (0, n):
            return len(text) if units else 0
        return bisect_left(range(len(text) + 1), units + 1, key=begun) - 1

    few, many = sorted((first % (n + 1), second % (n + 1)))
    return n, byte_after(few), byte_after(many)


def _cuts(unit: str):
    @pandas_udf("n long, first long, second long")
    def cuts(texts: pd.Series, first: pd.Series, second: pd.Series) -> pd.DataFrame:
        found = [cut_points(t, a, b, unit) for t, a, b in zip(texts, first.tolist(), second.tolist())]
        return pd.DataFrame(found, columns=["n", "first", "second"], dtype="int64")
    return cuts


def fill_in_middle(docs: DataFrame, unit: str = "character", percent: int = 90, suffix_first_percent: int = 20,
                   seed: int = 1) -> DataFrame:
    """Every document with its middle moved to the end.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Cuts
    fall between characters (code points), or before words if ``unit`` is
    "word". About ``percent`` of the texts are rearranged, of these
    ``suffix_first_percent`` with the suffix in front. The choices follow a
    hash of ``seed`` and ``doc_id``, so reruns agree.

    Returns doc_id, n (units of the text), form, output, and prefix_chars and
    middle_chars (code points). Forms: "psm" is prefix, suffix, middle; "spm"
    is suffix, prefix, middle; "plain" is the text as it was, with null
    lengths. Null and empty texts and texts that hold one of the three marks
    are always plain; null gives an empty output. Repeated rows give repeated
    results, rows without id share one draw, and no rows give no rows.
    """
    digest = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring("digest", 1 + 8 * i, 8), 16, 10).cast("long").alias(f"draw{i}") for i in range(4)]
    rows = (docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("octets"), digest.alias("digest"))
            .select("doc_id", "octets", *draws)
            .withColumn("cut", _cuts(unit)("octets", "draw0", "draw1")))
    text = F.col("octets").cast("string")
    marked = F.contains(text, F.lit(PREFIX)) | F.contains(text, F.lit(SUFFIX)) | F.contains(text, F.lit(MIDDLE))
    form = (F.when((text == "") | marked | (F.col("draw2") % 100 >= percent), "plain")
            .when(F.col("draw3") % 100 < suffix_first_percent, "spm").otherwise("psm"))

    def between(start: Column, end: Column) -> Column:
        return F.substring("octets", (start + 1).cast("int"), (end - start).cast("int")).cast("string")

    parts = rows.select("doc_id", "cut.n", form.alias("form"), text.alias("text"),
                        between(F.lit(0), F.col("cut.first")).alias("prefix"),
                        between(F.col("cut.first"), F.col("cut.second")).alias("middle"),
                        between(F.col("cut.second"), F.octet_length("octets")).alias("suffix"))
    prefix, suffix, middle = (F.concat(F.lit(mark), name) for mark, name in
                              ((PREFIX, "prefix"), (SUFFIX, "suffix"), (MIDDLE, "middle")))
    output = (F.when(F.col("form") == "psm", F.concat(prefix, suffix, middle))
              .when(F.col("form") == "spm", F.concat(suffix, prefix, middle)).otherwise(F.col("text")))
    moved = F.col("form") != "plain"
    return parts.select("doc_id", "n", "form", output.alias("output"),
                        F.when(moved, F.length("prefix")).cast("long").alias("prefix_chars"),
                        F.when(moved, F.length("middle")).cast("long").alias("middle_chars"))


def restored(output: Column, form: Column) -> Column:
    """The original text of an ``output`` of the given ``form``."""
    def piece(start: str, end: str | None) -> Column:
        rest = F.split_part(output, F.lit(start), F.lit(2))
        return F.split_part(rest, F.lit(end), F.lit(1)) if end else rest

    return (F.when(form == "psm", F.concat(piece(PREFIX, SUFFIX), piece(MIDDLE, None), piece(SUFFIX, MIDDLE)))
            .when(form == "spm", F.concat(piece(PREFIX, MIDDLE), piece(MIDDLE, None), piece(SUFFIX, PREFIX)))
            .otherwise(output))
