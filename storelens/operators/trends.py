"""Rating and volume over time per bank code.

All start from processed reviews with a bank code and a readable day.
Daily pre-aggregation keeps window inputs at one row per bank and day, so
window partitions are bounded by the calendar, not by review volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F


def _dated(processed: DataFrame) -> DataFrame:
    return processed.where(F.col("bank_code").isNotNull() & F.col("review_date").isNotNull())


def monthly_rating_trend(processed: DataFrame) -> DataFrame:
    """Monthly reviews, mean rating and share rated two stars or less."""
    return _dated(processed).groupBy("bank_code", "review_year", "review_month").agg(
        F.count(F.lit(1)).alias("reviews"), F.avg("rating").alias("avg_rating"),
        F.avg((F.col("rating") <= 2).cast("double")).alias("low_share"))


def weekly_review_volume(processed: DataFrame) -> DataFrame:
    """Weekly reviews and mean rating, weeks starting on Monday."""
    week = F.date_trunc("week", F.col("review_date")).cast("date")
    return _dated(processed).groupBy("bank_code", week.alias("week_start")).agg(
        F.count(F.lit(1)).alias("reviews"), F.avg("rating").alias("avg_rating"))


def rolling_rating_average(processed: DataFrame, days: int = 30) -> DataFrame:
    """Mean rating over the ``days`` calendar days ending on each review day."""
    daily = _dated(processed).groupBy("bank_code", F.col("review_date").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s"))
    ordinal = F.unix_date(F.col("day"))
    w = Window.partitionBy("bank_code").orderBy(ordinal).rangeBetween(-(days - 1), 0)
    return daily.select(
        "bank_code", "day", F.sum("n").over(w).alias("window_reviews"),
        (F.sum("s").over(w) / F.sum("n").over(w)).alias("avg_rating_30d"))


def monthly_bank_ranking(processed: DataFrame) -> DataFrame:
    """Bank codes ranked by mean rating within each month; ties share a rank."""
    monthly = _dated(processed).groupBy("review_year", "review_month", "bank_code").agg(
        F.count(F.lit(1)).alias("reviews"), F.sum("rating").alias("total"))
    avg = F.col("total") / F.col("reviews")
    w = Window.partitionBy("review_year", "review_month").orderBy(avg.desc())
    return monthly.select("review_year", "review_month", "bank_code", "reviews",
                          avg.alias("avg_rating"), F.rank().over(w).cast("int").alias("rank"))
