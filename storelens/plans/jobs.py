"""Jobs that write tables: raw and processed reviews, app_info, and the
incremental per-file cleaning of exported review files.

Each job takes its output locations as arguments. The query functions of
(spark, data_dir) run a job into a fresh folder below the shared
checkpoint root and return what it wrote, read back.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from storelens import schemas
from storelens.operators import cleaning, ingest, merging, quality
from storelens.session import materialize, new_work_dir
from storelens.sources import csv_io
from storelens.sources.tables import read_table

PROCESSED_WITH_SOURCE = T.StructType(
    schemas.PROCESSED_REVIEWS.fields
    + [T.StructField("export_file", T.StringType(), True), T.StructField("line_no", T.LongType(), True)]
)


# -- raw and processed review tables ------------------------------------------------

def write_raw_reviews(raw_reviews: DataFrame, path: str) -> bool:
    """Replace the raw review CSV table; nothing is written when no rows remain.

    The rows are stored once in the shared folder, so looking whether there
    are any does not run the ingest a second time.
    """
    spark = raw_reviews.sparkSession
    staged = new_work_dir(spark, "collected_reviews")
    raw_reviews.write.parquet(staged)
    return csv_io.write_csv(spark.read.schema(raw_reviews.schema).parquet(staged), path, skip_empty=True)


def write_app_info(app_info: DataFrame, path: str) -> bool:
    """Replace the app_info CSV table; nothing is written when no rows remain."""
    return csv_io.write_csv(app_info, path, skip_empty=True)


def write_processed_reviews(processed: DataFrame, path: str, fmt: str = "csv") -> None:
    """Write processed reviews sorted by bank, newest day first, review id.

    The sort is a range-partitioned global sort, so part files are ordered
    and each is sorted; CSV output has a header and no index column.
    """
    ordered = cleaning.sort_reviews(processed)
    if fmt == "csv":
        csv_io.write_csv(ordered, path)
    else:
        ordered.write.mode("overwrite").format(fmt).save(path)


def preprocess_reviews(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Clean the exported records into processed_reviews, write it, read it back."""
    path = output_path or new_work_dir(spark, "processed_reviews")
    processed = cleaning.preprocess(read_table(spark, data_dir, "review_exports"))
    write_processed_reviews(processed, path)
    return csv_io.read_written_csv(spark, path, schemas.PROCESSED_REVIEWS)


def ingest_reviews_job(spark: SparkSession, data_dir: str, output_path: str, **params) -> bool:
    """Ingest landed review payloads into the raw_reviews CSV table."""
    raw = ingest.ingest_reviews(read_table(spark, data_dir, "review_payloads"),
                                read_table(spark, data_dir, "app_registry"), **params)
    return write_raw_reviews(raw, output_path)


def ingest_app_info_job(spark: SparkSession, data_dir: str, output_path: str, **params) -> bool:
    """Ingest landed app payloads into the app_info CSV table."""
    info = ingest.ingest_app_info(read_table(spark, data_dir, "app_payloads"),
                                  read_table(spark, data_dir, "app_registry"), **params)
    return write_app_info(info, output_path)


def preprocess_saved_reviews(spark: SparkSession, raw_path: str, output_path: str,
                             report_path: str | None = None) -> None:
    """Clean the raw review CSV that a collection saved; then write the quality report of this run."""
    raw = csv_io.read_csv(spark, raw_path, schemas.RAW_REVIEWS, required=cleaning.REQUIRED_COLUMNS)
    _clean_and_report(raw, output_path, report_path)


def _clean_and_report(raw: DataFrame, output_path: str, report_path: str | None) -> None:
    write_processed_reviews(cleaning.preprocess(raw), output_path)
    if report_path:
        quality.quality_report(raw).write.mode("overwrite").parquet(report_path)


def collect_clean_report(spark: SparkSession, data_dir: str, work_path: str | None = None) -> DataFrame:
    """Collect, save, clean what was saved, save that, report: the whole run over landed payloads.

    Writes app_info, raw_reviews, processed_reviews and quality_report below
    ``work_path`` and returns the processed reviews, read back. All reviews
    of registered apps count, not only the newest. When nothing was
    collected, earlier raw reviews stay and nothing is cleaned.
    """
    base = work_path or new_work_dir(spark, "collect_clean_report")
    processed = f"{base}/processed_reviews"
    ingest_app_info_job(spark, data_dir, f"{base}/app_info")
    if not ingest_reviews_job(spark, data_dir, f"{base}/raw_reviews", n=None):
        return spark.createDataFrame([], schemas.PROCESSED_REVIEWS)
    raw = csv_io.read_written_csv(spark, f"{base}/raw_reviews", schemas.RAW_REVIEWS, required=cleaning.REQUIRED_COLUMNS)
    _clean_and_report(raw, processed, f"{base}/quality_report")
    return csv_io.read_written_csv(spark, processed, schemas.PROCESSED_REVIEWS)


def merge_legacy_exports(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Write collected and old exported reviews as one cleaned table without repeats, and read it back.

    The table is replaced as a whole, so another run adds no review twice.
    """
    path = output_path or new_work_dir(spark, "merged_reviews")
    exported = cleaning.preprocess(read_table(spark, data_dir, "review_exports"), keep=["export_file", "line_no"])
    merging.merge_exports(collect_clean_report(spark, data_dir), exported).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _written_or_empty(spark: SparkSession, wrote: bool, path: str, schema: T.StructType) -> DataFrame:
    if not wrote:
        return spark.createDataFrame([], schema)
    return csv_io.read_written_csv(spark, path, schema, required=schema.fieldNames())


def ingest_reviews(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Run the review ingest into a raw_reviews table and read the table back."""
    path = output_path or new_work_dir(spark, "raw_reviews")
    return _written_or_empty(spark, ingest_reviews_job(spark, data_dir, path), path, schemas.RAW_REVIEWS)


def ingest_app_info(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Run the app metadata ingest into an app_info table and read the table back."""
    path = output_path or new_work_dir(spark, "app_info")
    return _written_or_empty(spark, ingest_app_info_job(spark, data_dir, path), path, schemas.APP_INFO)


def quarantine_invalid_exports(spark: SparkSession, data_dir: str, quarantine_path: str) -> DataFrame:
    """Write records the cleaning drops, with all their original fields, to a quarantine table.

    Returns the validation of every record (fate, readability flags, token
    count); missing required columns fail before anything is written.
    """
    checked = cleaning.validate_records(read_table(spark, data_dir, "review_exports"))
    raw_cols = schemas.REVIEW_EXPORTS.fieldNames()
    checked.where(F.col("fate") != cleaning.FATE_KEPT).select(*raw_cols, "fate") \
        .write.mode("overwrite").parquet(quarantine_path)
    return checked


def validate_review_exports(spark: SparkSession, data_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Validate every exported record and quarantine the ones the cleaning drops."""
    path = quarantine_path or new_work_dir(spark, "export_quarantine")
    checked = quarantine_invalid_exports(spark, data_dir, path)
    return checked.select("export_file", "line_no", "review_id", "fate", "rating_unreadable",
                          "thumbs_unreadable", "date_unreadable", "token_fields")


def raw_csv_round_trip(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write the raw review records as a headed CSV folder and read them back by name."""
    target = path or new_work_dir(spark, "raw_reviews_csv")
    csv_io.write_csv(read_table(spark, data_dir, "review_exports"), target)
    return csv_io.read_written_csv(spark, target, schemas.REVIEW_EXPORTS,
                           required=cleaning.REQUIRED_COLUMNS)


# -- incremental cleaning, one export file at a time ---------------------------------------

def file_key(export_file: F.Column) -> F.Column:
    """A short, path-safe partition value standing for one export file."""
    return F.substring(F.sha1(export_file), 1, 16)


def incremental_preprocess_files(spark: SparkSession, raw: DataFrame, output_path: str,
                                 ledger_path: str, commits: int = 1) -> DataFrame:
    """Clean export files not yet done and return the whole table.

    The pending files are cleaned in ``commits`` steps, each with one scan; a
    stop loses the step at hand only. A step writes one partition per file with
    dynamic partition overwrite, so a file processed again after a stop
    replaces its rows instead of adding to them, and lists its files as done
    after that. Records read twice within a file stay twice, as in the input.
    """
    pending = raw.select("export_file").distinct()
    try:
        pending = pending.join(spark.read.parquet(ledger_path), "export_file", "left_anti")
    except AnalysisException:
        pass  # no ledger yet: nothing is done
    pending = materialize(pending)
    for step in range(commits):
        files = pending.where(F.pmod(F.xxhash64("export_file"), F.lit(commits)) == step)
        first, last = files.agg(F.min("export_file"), F.max("export_file")).first()
        if first is None:
            continue
        # The range reaches the scan, which skips files named before or after it.
        rows = raw.where(F.col("export_file").between(first, last)).join(files, "export_file", "left_semi")
        processed = cleaning.preprocess(rows, keep=["export_file", "line_no"])
        # A row without line number marks each file, so that a file whose rows
        # are all dropped now still replaces the rows it had before.
        (processed.unionByName(files, allowMissingColumns=True)
         .withColumn("file_key", file_key(F.col("export_file")))
         .select(*schemas.PROCESSED_COLUMNS, "export_file", "line_no", "file_key")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("file_key").parquet(output_path))
        files.write.mode("append").parquet(ledger_path)
    return read_processed_files(spark, output_path)


def read_processed_files(spark: SparkSession, output_path: str) -> DataFrame:
    schema = T.StructType(PROCESSED_WITH_SOURCE.fields + [T.StructField("file_key", T.StringType(), True)])
    return spark.read.schema(schema).parquet(output_path).where("line_no is not null").drop("file_key")


def incremental_preprocess(spark: SparkSession, data_dir: str, work_path: str | None = None) -> DataFrame:
    """Incrementally clean the exported review files into processed_reviews."""
    base = work_path or new_work_dir(spark, "incremental_processed")
    return incremental_preprocess_files(spark, read_table(spark, data_dir, "review_exports"),
                                        f"{base}/processed_reviews", f"{base}/done_files")
