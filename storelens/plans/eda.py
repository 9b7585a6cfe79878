"""The end-to-end exploration run: ingest, clean, chart data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from storelens.operators import cleaning, distributions, ingest
from storelens.schemas import RAW_REVIEW_COLUMNS
from storelens.sources.tables import read_table


def raw_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Freshly ingested reviews and legacy exported records, as text fields.

    Ingested rows are rendered as text, the form in which the collection
    stage hands them to the cleaning stage, so both sources are cleaned by
    the same rules.
    """
    ingested = ingest.ingest_reviews(read_table(spark, data_dir, "review_payloads"),
                                     read_table(spark, data_dir, "app_registry"))
    as_text = ingested.select(*[F.col(c).cast("string").alias(c) for c in RAW_REVIEW_COLUMNS])
    exported = read_table(spark, data_dir, "review_exports").select(*RAW_REVIEW_COLUMNS)
    return as_text.unionByName(exported)


def store_scores(app_info: DataFrame) -> DataFrame:
    """The store's own score (x) and number of ratings (y) of each bank's app, as chart rows."""
    return app_info.select(F.lit("store_scores").alias("chart"), F.col("bank_code").alias("series"),
                           F.col("score").alias("x"), F.col("ratings").cast("double").alias("y"))


def eda_chart_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chart data of all cleaned reviews (ratings, banks, lengths), with the store's scores alongside."""
    app_info = ingest.ingest_app_info(read_table(spark, data_dir, "app_payloads"),
                                      read_table(spark, data_dir, "app_registry"))
    charts = distributions.chart_data(cleaning.preprocess(raw_records(spark, data_dir)))
    return charts.unionByName(store_scores(app_info))
