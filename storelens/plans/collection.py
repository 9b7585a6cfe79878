"""Queries over landed payloads: ingestion and collection reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storelens.operators import ingest
from storelens.sources.tables import read_table


def _reviews_timed(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.ingest_reviews_timed(read_table(spark, data_dir, "review_payloads"),
                                       read_table(spark, data_dir, "app_registry"))


def ingest_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.ingest_reviews(read_table(spark, data_dir, "review_payloads"),
                                 read_table(spark, data_dir, "app_registry"))


def ingest_app_info(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.ingest_app_info(read_table(spark, data_dir, "app_payloads"),
                                  read_table(spark, data_dir, "app_registry"))


def _collected_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.collected_reviews(read_table(spark, data_dir, "review_payloads"),
                                    read_table(spark, data_dir, "app_registry"))


def collected_per_bank(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.collected_per_bank(_collected_reviews(spark, data_dir),
                                     read_table(spark, data_dir, "app_registry"))


def banks_without_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.banks_without_reviews(_collected_reviews(spark, data_dir),
                                        read_table(spark, data_dir, "app_registry"))


def sample_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.sample_reviews(_reviews_timed(spark, data_dir))


def head_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.head_reviews(_reviews_timed(spark, data_dir))
