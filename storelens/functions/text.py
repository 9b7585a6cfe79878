"""Review text: whitespace normalisation, length, words and labels."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# The 29 code points a Unicode-aware ``\s`` matches: tab to carriage
# return, the four information separators, space, next line, no-break
# space, Ogham space, the en quad to hair space block, line and paragraph
# separators, narrow no-break, medium mathematical and ideographic spaces.
WHITESPACE_CLASS = (
    r"[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)

# A word is a maximal run of Unicode letters (general category L).
WORD_PATTERN = r"\p{L}+"

STAR = "⭐"


def normalize_whitespace(c: Column) -> Column:
    """Collapse each whitespace run to one space and strip both ends.

    Collapsing first makes every remaining edge character a plain space,
    which is all ``trim`` removes. Case, punctuation and emoji are kept.
    """
    return F.trim(F.regexp_replace(c, WHITESPACE_CLASS + "+", " "))


def is_blank(c: Column) -> Column:
    """True when the text holds only whitespace (or nothing).

    Cheaper than normalising and measuring: one anchored scan.
    """
    return c.rlike("^" + WHITESPACE_CLASS + "*$")


def text_length(c: Column) -> Column:
    """Number of code points (an emoji with a skin tone counts two)."""
    return F.length(c).cast("int")


def words(c: Column) -> Column:
    """Lower-cased words of a text, in order, repeats kept.

    Words are cut first: lower-casing a letter such as the dotted capital I
    adds a combining mark, which would split the word.
    """
    return F.transform(F.regexp_extract_all(c, F.lit(WORD_PATTERN), 0), F.lower)


def star_label(rating: Column) -> Column:
    """The star character repeated by the whole part of the rating.

    Empty below one star, null for a null rating.
    """
    whole = F.floor(rating).cast("int")
    return F.when(rating.isNotNull(), F.repeat(F.lit(STAR), F.greatest(whole, F.lit(0))))


def text_preview(c: Column, width: int = 200) -> Column:
    """The first ``width`` code points followed by '...', even for short text."""
    return F.concat(F.substring(c, 1, width), F.lit("..."))


def text_or_empty(c: Column) -> Column:
    """The value as text, or the empty string for null."""
    return F.coalesce(c.cast("string"), F.lit(""))
