"""Secrets in texts: known credential forms and random-looking strings.

Text that people write splits into few, long pieces of a tokenizer's
vocabulary; keys and passwords split into many short ones. Strings with few
characters per token are therefore reported, unless they have the form of a
known digest, identifier or time.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator

import pandas as pd
import tiktoken
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.functions import pandas_udf

KINDS = ("assign", "access", "hex", "random")
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.IGNORECASE | re.ASCII)
# Runs long enough are matched at once; a shorter run contains no longer one.
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")
SHORTEST = 12  # characters of a random string
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{%d,}" % SHORTEST)
# Passwords with punctuation: all printable characters between two spaces or quotes, if letters, digits and signs mix.
_PASSWORD = re.compile(r"""(?<![^\s"'])(?=[^\s"']*[0-9])(?=[^\s"']*[a-z])(?=[^\s"']*[A-Z])(?=[^\s"']*[!@#$%%^&*?~])"""
                       r"""[!#-&(-~]{%d,64}(?![^\s"'])""" % SHORTEST)
_PLAIN_SIGNS = re.compile(r"://|[<>(){}]|@[A-Za-z0-9-]+\.|&[a-z]+;")  # of links, mark-up, code, mail addresses
_PARTS = (re.compile(r"[^/=]+"), re.compile(r"[^_-]+"))  # of paths and assignments, then of names
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_WORDS = re.compile(r"[/=_-]*(?:(?:[A-Z]?[a-z]+|[A-Z]+|[0-9]+)(?:[/=_-]+|$))+")  # and numbers, with separators
_KNOWN = re.compile(
    r"[0-9a-fA-F]{32}|[0-9a-fA-F]{40}|[0-9a-fA-F]{56}|[0-9a-fA-F]{64}|[0-9a-fA-F]{96}|[0-9a-fA-F]{128}"  # digests
    r"|[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}"                                              # UUIDs
    r"|[0-9]{4}-?[0-9]{2}-?[0-9]{2}T[0-9]{2,6}Z?"                                                       # times
    r"|[0-9_=+/-]+")                                                                                    # numbers, rules


def known_forms(text: str) -> list[tuple[int, int, str]]:
    """(start, rank of kind, kind:start:end) of assigned secrets, access keys and hexadecimal runs."""
    found = [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 12]
    found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    return [(start, kind, f"{KINDS[kind]}:{start}:{end}") for start, kind, end in found]


class RandomStrings:
    """Finds strings with few characters per token of a byte-pair vocabulary."""

    def __init__(self, ranks: bytes, characters_per_token: float):
        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=table, special_tokens={})
        self.least = characters_per_token

    def find(self, text: str) -> list[tuple[int, int, str]]:
        found = [span for m in _CANDIDATE.finditer(text) for span in self._within(m[0], m.start())]
        for m in _PASSWORD.finditer(text):
            # Signs are tokens of their own in ordinary text too, so the bound is lower.
            if not _PLAIN_SIGNS.search(m[0]) and len(m[0]) < (self.least - 0.5) * len(self.encoding.encode_ordinary(m[0])):
                found = [span for span in found if span[1] <= m.start() or span[0] >= m.end()] + [m.span()]
        return [(start, 3, f"random:{start}:{end}") for start, end in sorted(found)]

    def _within(self, string: str, start: int, depth: int = 0) -> Iterator[tuple[int, int]]:
        """The whole string if it looks random, else those of its parts that do."""
        if len(string) < SHORTEST or _KNOWN.fullmatch(string):
            return
        if len(string) < self._cut(string) * len(self.encoding.encode_ordinary(string)):
            yield start, start + len(string)
        elif depth < len(_PARTS):
            for m in _PARTS[depth].finditer(string):
                yield from self._within(m[0], start + m.start(), depth + 1)

    def _cut(self, string: str) -> float:
        """Characters per token below which a string looks random.

        Lower for short words in usual case: under one in a hundred ordinary
        words is below it. Short words joined by separators have few characters
        per token too, so only their parts are judged, unless a long string
        also has digits.
        """
        if _WORD.fullmatch(string):
            return self.least - (0.4 if len(string) < 16 else 0.2 if len(string) < 20 else 0)
        digits = any(c.isdigit() for c in string)
        return 0 if _WORDS.fullmatch(string) and not (digits and len(string) >= 20) else self.least


def secrets(docs: DataFrame, vocabulary: str, characters_per_token: float = 2.2) -> Column:
    """Column with the secrets in the ``text`` of ``docs``.

    A struct of n_assign, n_access and n_hex (known forms), base_spans (those
    as kind:start:end in code points, by start and then kind) and spans (with
    the random strings added). Reads whole texts; null and empty texts have
    no secrets. Repeated rows get equal results, other columns are ignored, and
    a table without rows gives none. ``vocabulary`` is a file of tiktoken ranks, whose bytes travel
    with the tasks.
    """
    with open(vocabulary, "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    @pandas_udf("n_assign long, n_access long, n_hex long, base_spans array<string>, spans array<string>")
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        strings = RandomStrings(shared.value, characters_per_token)
        for texts in batches:
            rows = []
            for text in texts:
                base = sorted(known_forms(text or ""))
                kinds = [kind for _, kind, _ in base]
                every = sorted(base + strings.find(text or ""))
                rows.append((kinds.count(0), kinds.count(1), kinds.count(2),
                             [s for _, _, s in base], [s for _, _, s in every]))
            yield pd.DataFrame(rows, columns=["n_assign", "n_access", "n_hex", "base_spans", "spans"])
    return scan(docs["text"])


def joined(spans: Column) -> Column:
    return F.concat_ws(",", spans)
