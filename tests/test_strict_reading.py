"""Values that look readable but are not, and files that differ in layout. All rows are made up."""

import datetime

import pytest
from pyspark.sql import functions as F

from storelens import schemas
from storelens.functions.payload import parse_object
from storelens.functions.text import words
from storelens.functions.values import iso_day, review_time
from storelens.operators import apps, quality, reports
from storelens.plans import jobs
from storelens.sources import csv_io


def values(spark, texts, column):
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, c string")
    return [r[0] for r in rows.orderBy("i").select(column(F.col("c"))).collect()]


def test_times_of_day_must_exist(spark):
    day = datetime.date(2024, 3, 1)
    texts = ["2024-03-01 25:61:00", "2024-03-01 24:00", "2024-03-01T23:59:59Z", "2024-03-01 10:60", "2024-03-01\n"]
    assert values(spark, texts, iso_day) == [None, None, day, None, None]
    assert values(spark, ["2024-03-01 10:00:00\n", "2024-03-01 10:00:00"], review_time)[0] is None


def test_payload_must_be_one_object(spark):
    texts = ['{"a":1} {"b":2}', '{"a":1}}', '{"a":1},{"b":2}', '{"a":1', "[{}]", "", None, ' {"a":{"b":[1]}}\n', "{}"]
    found = values(spark, texts, parse_object)
    assert found == [None] * 7 + [{"a": '{"b":[1]}'}, {}]


def test_words_are_cut_before_lower_casing(spark):
    assert values(spark, ["İstanbul IŞIK don't"], words) == [["i̇stanbul", "işik", "don", "t"]]


def test_install_labels_are_strings_of_one_line(spark):
    rows = [('{"installs":"1,000+"}',), ('{"installs":"1,000+\\n"}',), ('{"installs":5000}',), ('{"installs":null}',)]
    payloads = spark.createDataFrame(rows, "payload string")
    assert {(r["installs"], r["lower_bound"]) for r in apps.installs_lower_bound(payloads).collect()} == {
        ("1,000+", 1000), ("1,000+\n", None)}


def test_cast_failures_of_an_empty_table_have_a_row_per_column(spark):
    empty = spark.createDataFrame([], schemas.REVIEW_EXPORTS)
    assert {tuple(r) for r in quality.cast_failure_counts(empty).collect()} == {
        (c, 0, 0, 0) for c in ("rating", "thumbs_up", "review_date")}


def test_a_review_exported_and_read_twice_makes_no_repeat_reviewer(spark):
    rows = [("r1", "B", "Ann")] * 4 + [("r2", "B", "Bea"), ("r3", "B", "Bea"), ("r4", "B", "Anonymous"),
                                      (None, "B", "Cem"), (None, "B", "Cem")]
    processed = spark.createDataFrame(rows, "review_id string, bank_code string, user_name string")
    assert [tuple(r) for r in reports.reviewer_repeat_rate(processed).collect()] == [("B", 3, 1, pytest.approx(1 / 3))]


def test_csv_files_with_different_column_order(spark, scratch):
    path = f"{scratch}/mixed_headers"
    csv_io.write_csv(spark.createDataFrame([("1", "a,\n\"b\"")], "review_id string, review_text string"), path)
    spark.createDataFrame([("c", "2"), (None, "3")], "review_text string, review_id string").write.mode("append") \
        .options(**csv_io.WRITE_OPTIONS).csv(path)
    read = csv_io.read_csv(spark, path, schemas.REVIEW_EXPORTS)
    assert sorted((r["review_id"], r["review_text"]) for r in read.collect()) == [
        ("1", "a,\n\"b\""), ("2", "c"), ("3", None)]


def test_a_file_without_kept_rows_replaces_its_old_rows(spark, scratch):
    def exports(rating):
        row = dict.fromkeys(schemas.REVIEW_EXPORTS.fieldNames()) | {
            "review_id": "1", "review_text": "fine", "rating": rating, "bank_name": "B", "export_file": "f", "line_no": 1}
        return spark.createDataFrame([tuple(row.values())], schemas.REVIEW_EXPORTS)
    out = f"{scratch}/replaced/out"
    assert jobs.incremental_preprocess_files(spark, exports("5"), out, f"{scratch}/replaced/a").count() == 1
    assert jobs.incremental_preprocess_files(spark, exports("9"), out, f"{scratch}/replaced/b").count() == 0


def test_collection_is_saved_cleaned_and_reported(spark, data_dir, scratch):
    base = f"{scratch}/whole_run"
    processed = jobs.collect_clean_report(spark, data_dir, base)
    raw = csv_io.read_csv(spark, f"{base}/raw_reviews", schemas.RAW_REVIEWS)
    report = spark.read.parquet(f"{base}/quality_report").first()
    assert report["original_count"] == raw.count() > report["final_count"] == processed.count() > 0
    assert csv_io.read_csv(spark, f"{base}/app_info", schemas.APP_INFO).count() > 0
    assert not jobs.write_raw_reviews(raw.limit(0), f"{base}/raw_reviews") and raw.count() > 0
