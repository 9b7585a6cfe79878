"""Review versions: late copies, returning states, repeats; merges write only their batch."""

import datetime
import os

from storelens.operators import current
from storelens.schemas import APP_REGISTRY, REVIEW_PAYLOADS

T0 = datetime.datetime(2024, 1, 1)


def day(n):
    return T0 + datetime.timedelta(days=n)


def copies(spark, rows):
    """Made-up copies of review r: (day fetched, text, seconds until landed)."""
    data = [(n, "p", "app", "en", "et", day(n), day(n) + datetime.timedelta(seconds=s),
             f'{{"reviewId":"r","score":5,"thumbsUpCount":{n},"content":"{text}"}}') for n, text, s in rows]
    registry = spark.createDataFrame([("B", "app", "Bank")], APP_REGISTRY)
    return current.review_copies(spark.createDataFrame(data, REVIEW_PAYLOADS), registry)


def folder_bytes(path):
    return sum(os.path.getsize(os.path.join(d, f)) for d, _, files in os.walk(path) for f in files)


def test_small_merge_writes_little_and_repeats_change_nothing(spark, scratch, data_dir):
    from storelens.sources.tables import read_table

    payloads = read_table(spark, data_dir, "review_payloads")
    registry = read_table(spark, data_dir, "app_registry")
    path = f"{scratch}/current_small"
    every = current.review_copies(payloads, registry)
    current.upsert_into(spark, every, path)
    table = folder_bytes(path)
    current.upsert_into(spark, every.limit(20), path)
    assert folder_bytes(path) - table < table / 5
    before = sorted(current.read_current(spark, path).collect())
    current.upsert_into(spark, every.limit(20), path)
    assert sorted(current.read_current(spark, path).collect()) == before
