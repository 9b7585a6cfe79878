"""Incremental cleaning: restarts and reprocessing never duplicate rows."""

from pyspark.sql import functions as F

from storelens.operators import cleaning
from storelens.plans import jobs
from storelens.plans.exports import raw_exports


def test_restart_and_reprocess(spark, data_dir, scratch):
    raw = raw_exports(spark, data_dir)
    files = sorted(r[0] for r in raw.select("export_file").distinct().collect())
    out, ledger = f"{scratch}/inc/out", f"{scratch}/inc/ledger"
    # a first run that stops after one file
    jobs.incremental_preprocess_files(spark, raw.where(F.col("export_file") == files[0]), out, ledger)
    # the restart sees every file; the finished one is skipped
    table = jobs.incremental_preprocess_files(spark, raw, out, ledger, commits=2)
    expected = cleaning.preprocess(raw, keep=["export_file", "line_no"])
    assert sorted(table.collect()) == sorted(expected.collect())
    # reprocessing a file replaces its rows
    jobs.incremental_preprocess_files(spark, raw.where(F.col("export_file") == files[-1]), out,
                                      f"{scratch}/inc/fresh_ledger")
    assert sorted(jobs.read_processed_files(spark, out).collect()) == sorted(expected.collect())
