"""Queries over current reviews and app metadata snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storelens.operators import apps, current, history, ingest, shifts
from storelens.session import new_work_dir
from storelens.sources.tables import read_table


def _current(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """The named columns of the current reviews."""
    return current.newest_values(read_table(spark, data_dir, "review_payloads"),
                                 read_table(spark, data_dir, "app_registry"), list(columns))


def _app_info(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.ingest_app_info(read_table(spark, data_dir, "app_payloads"),
                                  read_table(spark, data_dir, "app_registry"))


def upsert_current_reviews(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Merge every landed review copy into the current_reviews table and read it back."""
    path = table_path or new_work_dir(spark, "current_reviews")
    copies = current.review_copies(read_table(spark, data_dir, "review_payloads"),
                                   read_table(spark, data_dir, "app_registry"))
    current.upsert_into(spark, copies, path)
    return current.read_current(spark, path)


def review_history(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Add every landed review copy to the review_history table and read its versions."""
    path = table_path or new_work_dir(spark, "review_history")
    copies = current.review_copies(read_table(spark, data_dir, "review_payloads"),
                                   read_table(spark, data_dir, "app_registry"))
    history.add_copies(spark, copies, path)
    return history.read_history(spark, path)


def coverage_vs_store(spark: SparkSession, data_dir: str) -> DataFrame:
    return apps.coverage_vs_store(_current(spark, data_dir, "bank_code"), _app_info(spark, data_dir),
                                  read_table(spark, data_dir, "app_registry"))


def rating_vs_store_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return apps.rating_vs_store_score(_current(spark, data_dir, "rating"), _app_info(spark, data_dir),
                                      read_table(spark, data_dir, "app_registry"))


def reviews_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return apps.reviews_by_hour(_current(spark, data_dir, "review_at", "rating"))


def rating_by_app_version(spark: SparkSession, data_dir: str) -> DataFrame:
    return apps.rating_by_app_version(_current(spark, data_dir, "app_version", "review_at", "rating"))


def reply_rate_by_bank(spark: SparkSession, data_dir: str) -> DataFrame:
    return apps.reply_rate_by_bank(_current(spark, data_dir, "bank_code", "reply_content", "review_at",
                                            "replied_at"))


def top_helpful_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return apps.top_helpful_reviews(_current(spark, data_dir, "thumbs_up", "rating"))


def store_histogram_vs_collected(spark: SparkSession, data_dir: str) -> DataFrame:
    return apps.store_histogram_vs_collected(_current(spark, data_dir, "rating"),
                                             read_table(spark, data_dir, "app_payloads"),
                                             read_table(spark, data_dir, "app_registry"))


def app_score_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return apps.app_score_history(read_table(spark, data_dir, "app_payloads"))


def app_score_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return apps.app_score_changes(app_score_history(spark, data_dir))


def installs_lower_bound(spark: SparkSession, data_dir: str) -> DataFrame:
    return apps.installs_lower_bound(read_table(spark, data_dir, "app_payloads"))


def app_metadata_versions(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Write the app listing history table (replacing it) and read it back."""
    path = table_path or new_work_dir(spark, "app_listing_history")
    apps.app_metadata_versions(read_table(spark, data_dir, "app_payloads")) \
        .write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def reply_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    return apps.reply_templates(_current(spark, data_dir, "reply_content"))


def version_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    return apps.version_adoption(_current(spark, data_dir, "app_version", "review_at"))


def release_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average rating of the reviews written while each app release was current."""
    return apps.release_impact(_current(spark, data_dir, "review_at", "rating"),
                               read_table(spark, data_dir, "app_payloads"), read_table(spark, data_dir, "app_registry"))


def rating_after_reply(spark: SparkSession, data_dir: str) -> DataFrame:
    return apps.rating_after_reply(read_table(spark, data_dir, "review_payloads"),
                                   read_table(spark, data_dir, "app_registry"))


def rating_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stretches of days between which an app's average rating changed for good."""
    return shifts.rating_shifts(_current(spark, data_dir, "review_at", "rating"))


def reply_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of reviews still without a reply after so many hours, per app."""
    return apps.reply_survival(_current(spark, data_dir, "review_at", "reply_content", "replied_at",
                                        "last_fetched_at"))
