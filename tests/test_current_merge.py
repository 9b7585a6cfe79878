"""The current-review merge: newest copy wins, order and repeats do not matter."""

import datetime
from concurrent.futures import ThreadPoolExecutor

import pytest

from storelens.operators import current
from storelens.schemas import APP_REGISTRY, REVIEW_PAYLOADS

T0 = datetime.datetime(2024, 1, 1)


def copies(spark, rows):
    data = [(run, f"p{run}", "app.b0", "en", "et", T0 + datetime.timedelta(days=day),
             T0 + datetime.timedelta(days=day, seconds=5), payload) for run, day, payload in rows]
    payloads = spark.createDataFrame(data, REVIEW_PAYLOADS)
    registry = spark.createDataFrame([("B0", "app.b0", "Bank 0")], APP_REGISTRY)
    return current.review_copies(payloads, registry)


OLD = (1, 0, '{"reviewId":"r1","thumbsUpCount":1,"content":"v1"}')
NEW = (2, 5, '{"reviewId":"r1","thumbsUpCount":9,"content":"v2","replyContent":"thanks"}')


def test_newer_copy_replaces_older_never(spark, scratch):
    path = f"{scratch}/current_a"
    current.upsert_into(spark, copies(spark, [NEW]), path)
    current.upsert_into(spark, copies(spark, [OLD]), path)
    (row,) = current.read_current(spark, path).collect()
    assert row["review_text"] == "v2" and row["thumbs_up"] == 9
    assert row["fetch_count"] == 2 and row["first_fetched_at"] == T0


def test_rerun_changes_nothing(spark, scratch):
    path = f"{scratch}/current_b"
    current.upsert_into(spark, copies(spark, [OLD, NEW]), path)
    first = current.read_current(spark, path).collect()
    current.upsert_into(spark, copies(spark, [OLD, NEW]), path)
    assert current.read_current(spark, path).collect() == first


def test_order_does_not_matter(spark, scratch):
    a, b = f"{scratch}/current_c", f"{scratch}/current_d"
    current.upsert_into(spark, copies(spark, [OLD]), a)
    current.upsert_into(spark, copies(spark, [NEW]), a)
    current.upsert_into(spark, copies(spark, [NEW]), b)
    current.upsert_into(spark, copies(spark, [OLD]), b)
    assert current.read_current(spark, a).collect() == current.read_current(spark, b).collect()


def test_stream_of_batches_equals_one_batch(spark, scratch, data_dir):
    from storelens.sources.tables import read_table

    payloads = read_table(spark, data_dir, "review_payloads")
    registry = read_table(spark, data_dir, "app_registry")
    whole = current.current_reviews(payloads, registry)
    path = f"{scratch}/current_e"
    for half in payloads.randomSplit([0.5, 0.5], seed=3):
        current.upsert_into(spark, current.review_copies(half, registry), path)
    assert sorted(current.read_current(spark, path).collect()) == sorted(whole.collect())


def test_writers_at_the_same_time_keep_their_rows(spark, scratch):
    path = f"{scratch}/current_writers"
    with ThreadPoolExecutor(2) as pool:
        list(pool.map(lambda row: current.upsert_into(spark, copies(spark, [row]), path), [OLD, NEW] * 2))
    (row,) = current.read_current(spark, path).collect()
    assert row["review_text"] == "v2" and row["fetch_count"] == 2


def test_only_a_missing_table_counts_as_empty(spark, scratch, tmp_path):
    assert current.read_current(spark, f"{scratch}/current_never_written").count() == 0
    (tmp_path / "batch=1").mkdir()
    (tmp_path / "batch=1" / "part-0.parquet").write_bytes(b"broken on purpose for this test")
    with pytest.raises(Exception):
        current.read_current(spark, str(tmp_path)).collect()
