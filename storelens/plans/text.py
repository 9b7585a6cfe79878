"""Queries over what the cleaned reviews say, how ratings trend, and samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storelens.operators import approx, cleaning, trends, wording
from storelens.plans.exports import processed_reviews
from storelens.sources.tables import read_table


def top_words_per_bank(spark: SparkSession, data_dir: str) -> DataFrame:
    return wording.top_words_per_bank(processed_reviews(spark, data_dir))


def approx_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return wording.approx_top_words(processed_reviews(spark, data_dir))


def keyword_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    return wording.keyword_mentions(processed_reviews(spark, data_dir))


def telling_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each bank's users complain about and what they praise."""
    return wording.telling_phrases(processed_reviews(spark, data_dir))


def script_mix_by_bank(spark: SparkSession, data_dir: str) -> DataFrame:
    return wording.script_mix_by_bank(processed_reviews(spark, data_dir))


def repeated_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return wording.repeated_texts(processed_reviews(spark, data_dir))


def monthly_rating_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.monthly_rating_trend(processed_reviews(spark, data_dir))


def weekly_review_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.weekly_review_volume(processed_reviews(spark, data_dir))


def rolling_rating_average(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.rolling_rating_average(processed_reviews(spark, data_dir))


def monthly_bank_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.monthly_bank_ranking(processed_reviews(spark, data_dir))


def approx_distinct_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_distinct_reviewers(processed_reviews(spark, data_dir))


def approx_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_length_quantiles(processed_reviews(spark, data_dir))


def stratified_review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    processed = cleaning.preprocess(read_table(spark, data_dir, "review_exports"), keep=["export_file", "line_no"])
    return approx.stratified_sample(processed).drop("export_file", "line_no")


def rating_from_text(spark: SparkSession, data_dir: str) -> DataFrame:
    from storelens.operators import sentiment

    return sentiment.rating_from_text(processed_reviews(spark, data_dir))


def review_sentiment(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Score every cleaned review, save reviews with sentiment, read them back."""
    from storelens.operators import sentiment
    from storelens.session import new_work_dir

    path = output_path or new_work_dir(spark, "reviews_with_sentiment")
    sentiment.review_sentiment(processed_reviews(spark, data_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def review_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Themes in each bank's cleaned reviews, learned from their words."""
    from storelens.operators import themes

    return themes.review_themes(processed_reviews(spark, data_dir))
