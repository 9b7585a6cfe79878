"""Reading numbers and dates out of raw text fields."""

from __future__ import annotations

from pyspark.sql import Column, functions as F
from pyspark.sql.types import NumericType, StringType

# A plain decimal number such as 4, 4.0, 4.5 or .5, optionally signed.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"

# An ISO day, optionally followed by 'T' or a space, a time of day and a
# UTC offset (Z, +03, -05:00 or -0500).
ISO_DAY_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"([T ]([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9](\.[0-9]{1,9})?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?)?\z"
)

# The review time format of store payloads: day, 'T' or space, HH:MM:SS.
REVIEW_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def decimal_or_null(c: Column) -> Column:
    """The decimal number written in the field as a double, else null."""
    return F.when(c.rlike(DECIMAL_PATTERN), c.try_cast("double"))


def is_unreadable_number(c: Column) -> Column:
    """A present field that is not a decimal number (false for null)."""
    return F.coalesce(~c.rlike(DECIMAL_PATTERN), F.lit(False))


def truncated_long(c: Column) -> Column:
    """The decimal number written, truncated toward zero, else null."""
    return decimal_or_null(c).try_cast("long")


def iso_day(c: Column) -> Column:
    """The written day of an ISO date or date-time, else null.

    The offset is not applied: ``2023-12-31 23:30:00-05:00`` is 2023-12-31.
    Impossible days such as ``2024-02-30`` give null.
    """
    return F.when(c.rlike(ISO_DAY_PATTERN), F.try_to_date(F.substring(c, 1, 10), "yyyy-MM-dd"))


def is_unreadable_date(c: Column) -> Column:
    """A present field that :func:`iso_day` cannot read (false for null)."""
    return F.coalesce(c.isNotNull() & iso_day(c).isNull(), F.lit(False))


def review_time(c: Column) -> Column:
    """Parse ``YYYY-MM-DD[T ]HH:MM:SS`` to a naive timestamp, else null."""
    return F.when(
        c.rlike(REVIEW_TIME_PATTERN),
        F.regexp_replace(c, "T", " ").try_cast("timestamp_ntz"),
    )


def as_double(c: Column, dtype) -> Column:
    """Numeric reading of a column that may already be typed.

    Text goes through :func:`decimal_or_null`; numbers are cast, and NaN
    becomes null because Spark orders NaN above every number.
    """
    if isinstance(dtype, StringType):
        return decimal_or_null(c)
    if isinstance(dtype, NumericType):
        d = c.cast("double")
        return F.when(~F.isnan(d), d)
    return c.try_cast("double")


def rounded_percent(part: Column, whole: Column, places: int = 2) -> Column:
    """100 * part / whole, rounded half to even for display; null for a zero whole.

    Operators return unrounded doubles; this is for report output only.
    """
    return F.bround(F.try_divide(part * F.lit(100.0), whole), places)
