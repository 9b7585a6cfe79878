"""Written tables: order of the processed table, quarantine contents."""

import csv
import datetime
import glob
import io

from pyspark.sql import functions as F

from storelens.plans import jobs


def test_processed_table_written_in_order(spark, data_dir, scratch):
    path = f"{scratch}/processed_sorted"
    jobs.preprocess_reviews(spark, data_dir, output_path=path)
    rows = []
    for part in sorted(glob.glob(f"{path}/part-*.csv")):
        with open(part, encoding="utf-8", newline="") as fh:
            reader = csv.DictReader(io.StringIO(fh.read()))
            assert reader.fieldnames[0] == "review_id" and "index" not in reader.fieldnames
            rows.extend(reader)
    assert len(rows) == 728

    def key(r):
        code = r["bank_code"]
        day = r["review_date"]
        ordinal = datetime.date.fromisoformat(day).toordinal() if day else None
        return (code == "", code, ordinal is None, -(ordinal or 0), r["review_id"])

    keys = [key(r) for r in rows]
    assert keys == sorted(keys)


def test_quarantine_keeps_original_fields(spark, data_dir, scratch):
    path = f"{scratch}/quarantine"
    checked = jobs.validate_review_exports(spark, data_dir, quarantine_path=path)
    dropped = checked.where(F.col("fate") != "kept").count()
    quarantined = spark.read.parquet(path)
    assert quarantined.count() == dropped
    raw = spark.read.parquet(f"{data_dir}/review_exports.parquet")
    assert set(raw.columns) <= set(quarantined.columns)
    assert quarantined.select(*raw.columns).subtract(raw).count() == 0
