"""Summaries of processed reviews: counts, shares and length statistics.

All take the processed review table. Grouped counts use Spark's partial
(map-side) aggregation; ranks over the few resulting groups use a window
on the already aggregated rows only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from storelens.functions.text import star_label


def _rank_all(*order) -> F.Column:
    # Ranking over aggregated rows (one per bank or rating), never raw rows.
    return F.row_number().over(Window.orderBy(*order)).cast("int")


def reviews_per_bank(processed: DataFrame) -> DataFrame:
    """Reviews per bank name, largest first, ties by name."""
    counts = processed.groupBy("bank_name").agg(F.count(F.lit(1)).alias("reviews"))
    return counts.withColumn(
        "position", _rank_all(F.col("reviews").desc(), F.col("bank_name").asc())
    )


def rating_distribution(processed: DataFrame) -> DataFrame:
    """Count, share of all rows and star label per observed rating."""
    counts = processed.groupBy("rating").agg(F.count(F.lit(1)).alias("reviews"))
    total = F.sum("reviews").over(Window.partitionBy())
    return counts.select(
        "rating", "reviews",
        (F.col("reviews") * 100.0 / total).alias("pct"),
        star_label(F.col("rating")).alias("stars"),
        _rank_all(F.col("rating").desc()).alias("position"),
    )


def rating_counts_by_bank(processed: DataFrame) -> DataFrame:
    """Reviews per (bank code, rating) and the rating's share of the bank."""
    counts = (processed.where(F.col("bank_code").isNotNull())
              .groupBy("bank_code", "rating").agg(F.count(F.lit(1)).alias("reviews")))
    bank_total = F.sum("reviews").over(Window.partitionBy("bank_code"))
    return counts.withColumn("share", F.col("reviews") / bank_total)


def bank_code_counts(processed: DataFrame) -> DataFrame:
    """Reviews per non-null bank code."""
    return (processed.where(F.col("bank_code").isNotNull())
            .groupBy("bank_code").agg(F.count(F.lit(1)).alias("reviews")))


def length_summary(processed: DataFrame, key: str) -> DataFrame:
    """Count, mean, exact median, min and max of text_length per ``key``.

    Rows are first counted per (key, length), a shuffle spread over both
    columns, so a group holding a third of all rows is not gathered in one
    task. The exact median is then the count-weighted percentile over at
    most one row per distinct length.
    """
    per_length = processed.groupBy(key, "text_length").agg(F.count(F.lit(1)).alias("n"))
    length = F.col("text_length")
    return per_length.groupBy(key).agg(
        F.sum("n").alias("reviews"),
        (F.sum(length * F.col("n")) / F.sum("n")).alias("length_mean"),
        F.percentile(length, 0.5, F.col("n")).cast("double").alias("length_median"),
        F.min(length).cast("int").alias("length_min"),
        F.max(length).cast("int").alias("length_max"),
    )


def text_length_stats(processed: DataFrame) -> DataFrame:
    return length_summary(processed, "bank_code")


def length_by_rating(processed: DataFrame) -> DataFrame:
    return length_summary(processed, "rating")


def filter_bank(df: DataFrame, bank_code: str) -> DataFrame:
    """Rows of one bank code (a filter Spark pushes into the scan)."""
    return df.where(F.col("bank_code") == bank_code)


def row_count(df: DataFrame) -> DataFrame:
    """One row with the number of rows, duplicates included."""
    return df.agg(F.count(F.lit(1)).alias("rows"))


def reviewer_repeat_rate(processed: DataFrame, anonymous: str = "Anonymous") -> DataFrame:
    """Per bank code: named reviewers, those with several reviews, and their share.

    A review exported or read several times counts once; a reviewer's records
    without a review id count as one review. The placeholder name for missing
    reviewers is left out, since it stands for many people.
    """
    named = processed.where(F.col("user_name") != anonymous)
    per_user = named.groupBy("bank_code", "user_name").agg(
        (F.count_distinct("review_id") + F.max(F.col("review_id").isNull().cast("int"))).alias("n"))
    return (per_user.groupBy("bank_code")
            .agg(F.count(F.lit(1)).alias("reviewers"),
                 F.count_if(F.col("n") > 1).alias("repeat_reviewers"))
            .withColumn("repeat_share", F.col("repeat_reviewers") / F.col("reviewers")))
