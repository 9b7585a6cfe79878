"""Missing-value tokens: exact field texts that mean "no value"."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, functions as F

# The default missing-value spellings of a common CSV reader; matching is
# exact, so case and surrounding spaces matter (" N/A " is a real value).
MISSING_TOKENS: tuple[str, ...] = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)


def null_if_token(c: Column, tokens: Iterable[str] = MISSING_TOKENS) -> Column:
    """The field, or null when it is exactly one of ``tokens``."""
    return F.when(~c.isin(list(tokens)), c)


def is_token(c: Column, tokens: Iterable[str] = MISSING_TOKENS) -> Column:
    """True when the field is exactly a missing token (false for null)."""
    return F.coalesce(c.isin(list(tokens)), F.lit(False))
