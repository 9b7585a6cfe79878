"""Cleaning raw review records into the processed review table.

The rules, applied in this order:

1. A field exactly equal to a missing-value token is null.
2. Rows with a null review_text, rating (not a decimal number) or bank_name
   are dropped as *missing*.
3. Text is whitespace-normalised; rows left empty are dropped as *empty*.
4. Ratings outside 1 to 5 are dropped as *invalid*.

A dropped row is attributed to its first failure only. Duplicate rows are
kept on purpose. All steps are narrow (no shuffle); only the optional final
sort repartitions.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, functions as F, types as T

from storelens.functions.text import is_blank, normalize_whitespace, text_length
from storelens.functions.tokens import MISSING_TOKENS, is_token, null_if_token
from storelens.functions.values import (
    as_double, is_unreadable_date, is_unreadable_number, iso_day, truncated_long,
)
from storelens.sources.tables import require_columns

# Columns the cleaning reads unguarded; the others are optional.
REQUIRED_COLUMNS = [
    "review_text", "rating", "bank_name", "user_name", "thumbs_up", "reply_content",
    "bank_code", "review_date",
]
CRITICAL_COLUMNS = ["review_text", "rating", "bank_name"]

FATE_MISSING, FATE_EMPTY, FATE_INVALID, FATE_KEPT = "missing", "empty", "invalid", "kept"
DEFAULT_USER = "Anonymous"


def null_tokens(df: DataFrame, columns: Iterable[str] | None = None,
                tokens: Iterable[str] = MISSING_TOKENS) -> DataFrame:
    """Turn exact missing-value tokens into null in text columns.

    Only string columns are touched, so typed columns are never re-cast.
    """
    tokens = list(tokens)
    wanted = set(columns) if columns is not None else None
    out = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.StringType) and (wanted is None or f.name in wanted):
            c = null_if_token(c, tokens)
        out.append(c.alias(f.name))
    return df.select(*out)


def _dtype(df: DataFrame, name: str):
    return df.schema[name].dataType


def rating_value(df: DataFrame) -> Column:
    """The rating as a double: the decimal number written, else null."""
    return as_double(F.col("rating"), _dtype(df, "rating"))


def fate_of(rating: Column, text: Column, bank_name: Column,
            low: float = 1.0, high: float = 5.0) -> Column:
    """First failure of a row: missing, then empty, then invalid, else kept."""
    return (
        F.when(text.isNull() | rating.isNull() | bank_name.isNull(), F.lit(FATE_MISSING))
        .when(is_blank(text), F.lit(FATE_EMPTY))
        .when(~rating.between(low, high), F.lit(FATE_INVALID))
        .otherwise(F.lit(FATE_KEPT))
    )


def with_fate(raw: DataFrame, tokens: Iterable[str] = MISSING_TOKENS) -> DataFrame:
    """Token-nulled raw rows plus ``rating_value`` and ``fate``."""
    require_columns(raw, REQUIRED_COLUMNS, "raw reviews")
    df = null_tokens(raw, tokens=tokens)
    df = df.withColumn("rating_value", rating_value(df))
    return df.withColumn(
        "fate", fate_of(F.col("rating_value"), F.col("review_text"), F.col("bank_name"))
    )


def _thumbs(df: DataFrame) -> Column:
    dtype = _dtype(df, "thumbs_up")
    c = F.col("thumbs_up")
    value = truncated_long(c) if isinstance(dtype, T.StringType) else c.try_cast("long")
    return F.coalesce(value, F.lit(0).cast("long"))


def _day(df: DataFrame, date_format: str | None = None) -> Column:
    dtype = _dtype(df, "review_date")
    c = F.col("review_date")
    if isinstance(dtype, T.StringType):
        if date_format:
            # A caller's pattern for non-ISO exports, such as "dd/MM/yyyy HH:mm".
            return F.try_to_timestamp(c, F.lit(date_format)).cast("date")
        return iso_day(c)
    return c.cast("date")


def processed_columns(df: DataFrame, keep: Iterable[str] = (), date_format: str | None = None) -> DataFrame:
    """Project evaluated rows to the processed layout.

    Output columns follow the processed order; optional inputs that are
    absent (review_id, source) are left out. ``keep`` carries extra input
    columns through, after the processed ones. ``date_format`` replaces the
    ISO-day rule with a Spark datetime pattern.
    """
    day = _day(df, date_format)
    exprs = {
        "review_id": F.col("review_id") if "review_id" in df.columns else None,
        "review_text": normalize_whitespace(F.col("review_text")),
        "rating": F.col("rating_value"),
        "review_date": day,
        "review_year": F.year(day),
        "review_month": F.month(day),
        "bank_code": F.col("bank_code"),
        "bank_name": F.col("bank_name"),
        "user_name": F.coalesce(F.col("user_name"), F.lit(DEFAULT_USER)),
        "thumbs_up": _thumbs(df),
        "text_length": text_length(normalize_whitespace(F.col("review_text"))),
        "source": F.col("source") if "source" in df.columns else None,
    }
    cols = [e.alias(name) for name, e in exprs.items() if e is not None]
    cols += [F.col(c) for c in keep]
    return df.select(*cols)


def preprocess(raw: DataFrame, tokens: Iterable[str] = MISSING_TOKENS,
               keep: Iterable[str] = (), date_format: str | None = None) -> DataFrame:
    """Raw review records to processed reviews (unsorted)."""
    evaluated = with_fate(raw, tokens)
    kept = evaluated.where(F.col("fate") == FATE_KEPT)
    return processed_columns(kept, keep, date_format)


def sort_reviews(df: DataFrame) -> DataFrame:
    """Bank code ascending, newest day first, nulls last, ties by review id."""
    order = [F.col("bank_code").asc_nulls_last(), F.col("review_date").desc_nulls_last()]
    if "review_id" in df.columns:
        order.append(F.col("review_id").asc_nulls_last())
    return df.orderBy(*order)


DATA_COLUMNS = [
    "review_id", "review_text", "rating", "review_date", "user_name", "thumbs_up",
    "reply_content", "bank_code", "bank_name", "app_id", "source",
]


def validate_records(raw: DataFrame, tokens: Iterable[str] = MISSING_TOKENS) -> DataFrame:
    """Every raw record, as read, with its fate, readability flags and token count.

    Flags hold whatever the fate: a rating or thumbs value that is present,
    not a token and not a decimal number; a date that is present, not a
    token and not a valid ISO day. ``token_fields`` counts data fields that
    are exactly a missing token.
    """
    require_columns(raw, REQUIRED_COLUMNS, "raw reviews")
    tokens = list(tokens)

    def nulled(name: str) -> Column:
        c = F.col(name)
        return null_if_token(c, tokens) if isinstance(_dtype(raw, name), T.StringType) else c

    def text_flag(name: str, check) -> Column:
        if not isinstance(_dtype(raw, name), T.StringType):
            return F.lit(False)
        return check(nulled(name))

    rating = as_double(nulled("rating"), _dtype(raw, "rating"))
    string_data = [c for c in DATA_COLUMNS
                   if c in raw.columns and isinstance(_dtype(raw, c), T.StringType)]
    token_fields = F.lit(0)
    for c in string_data:
        token_fields = token_fields + is_token(F.col(c), tokens).cast("int")
    return raw.select(
        *[F.col(c) for c in raw.columns],
        fate_of(rating, nulled("review_text"), nulled("bank_name")).alias("fate"),
        text_flag("rating", is_unreadable_number).alias("rating_unreadable"),
        text_flag("thumbs_up", is_unreadable_number).alias("thumbs_unreadable"),
        text_flag("review_date", is_unreadable_date).alias("date_unreadable"),
        token_fields.cast("int").alias("token_fields"),
    )
