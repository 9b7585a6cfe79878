"""Queries over exported raw review records (cleaning, quality, reports)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from storelens.operators import cleaning, distributions, quality, reports, summary
from storelens.sources.tables import read_table


def raw_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "review_exports")


def processed_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """The processed review table (unsorted) cleaned from the exports."""
    return cleaning.preprocess(raw_exports(spark, data_dir))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.quality_report(raw_exports(spark, data_dir))


def cleaning_funnel_by_bank(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.cleaning_funnel_by_bank(raw_exports(spark, data_dir))


def date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.date_range(raw_exports(spark, data_dir))


def missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.missing_profile(raw_exports(spark, data_dir))


def critical_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.critical_missing(raw_exports(spark, data_dir))


def null_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.null_token_counts(raw_exports(spark, data_dir))


def cast_failure_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.cast_failure_counts(raw_exports(spark, data_dir))


def reviews_per_bank(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.reviews_per_bank(processed_reviews(spark, data_dir))


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.rating_distribution(processed_reviews(spark, data_dir))


def rating_counts_by_bank(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.rating_counts_by_bank(processed_reviews(spark, data_dir))


def bank_code_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.bank_code_counts(processed_reviews(spark, data_dir))


def text_length_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.text_length_stats(processed_reviews(spark, data_dir))


def length_by_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.length_by_rating(processed_reviews(spark, data_dir))


def length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return distributions.length_histogram(processed_reviews(spark, data_dir))


def length_kde(spark: SparkSession, data_dir: str) -> DataFrame:
    return distributions.length_kde(processed_reviews(spark, data_dir))


def duplicate_export_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_export_rows(raw_exports(spark, data_dir))


def repeated_review_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.repeated_review_ids(raw_exports(spark, data_dir))


def export_bank_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.export_bank_mismatches(raw_exports(spark, data_dir),
                                          read_table(spark, data_dir, "app_registry"))


def reviewer_repeat_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.reviewer_repeat_rate(processed_reviews(spark, data_dir))


def largest_bank_summary(spark: SparkSession, data_dir: str, bank_code: str | None = None) -> DataFrame:
    """The printable quality summary of one bank, by default the one with the most records."""
    raw = raw_exports(spark, data_dir)
    if bank_code is None:
        largest = (reports.bank_code_counts(raw).orderBy(F.desc("reviews"), "bank_code").first())
        bank_code = largest["bank_code"] if largest else None
    return summary.summary_lines(raw, bank_code)
