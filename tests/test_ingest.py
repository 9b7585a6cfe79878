"""Ingestion of landed payloads: defaults, locale, registry and newest N."""

import datetime

from storelens.operators import ingest
from storelens.plans.jobs import write_raw_reviews
from storelens.schemas import APP_PAYLOADS, APP_REGISTRY, REVIEW_PAYLOADS

T0 = datetime.datetime(2024, 1, 1, 12, 0, 0)

# Made-up payloads for the test: absent keys, explicit nulls and broken JSON.
PAYLOADS = [
    ("app.b0", "en", "et", '{"reviewId":"r1","content":"fine","score":5,"at":"2023-12-01T10:00:00"}'),
    ("app.b0", "en", "et", '{"reviewId":"r2","content":null,"score":null,"userName":null,"at":null}'),
    ("app.b0", "en", "et", '{"reviewId":"r3"}'),
    ("app.b0", "en", "et", '{"reviewId":"r4","content":"trunc'),
    ("app.b0", "en", "et", "null"),
    ("app.b0", "fr", "et", '{"reviewId":"r5","content":"autre"}'),
    ("app.zz", "en", "et", '{"reviewId":"r6","content":"unregistered"}'),
    ("app.b1", "en", "et", '{"reviewId":"r7","content":"new","at":"2023-12-03 09:00:00"}'),
    ("app.b1", "en", "et", '{"reviewId":"r8","content":"old","at":"2023-11-03 09:00:00"}'),
]
REGISTRY = [("B0", "app.b0", "Bank 0"), ("B1", "app.b1", "Bank 1"), ("B3", "app.b3", "Bank 3")]


def frames(spark):
    rows = [(1, "p1", pkg, lang, country, T0, T0, payload) for pkg, lang, country, payload in PAYLOADS]
    return spark.createDataFrame(rows, REVIEW_PAYLOADS), spark.createDataFrame(REGISTRY, APP_REGISTRY)


def test_defaults_apply_only_to_absent_keys(spark):
    payloads, registry = frames(spark)
    got = {r["review_id"]: r for r in ingest.ingest_reviews(payloads, registry).collect()}
    assert set(got) == {"r1", "r2", "r3", "r7", "r8"}
    assert got["r3"]["review_text"] == "" and got["r3"]["rating"] == 0.0
    assert got["r3"]["user_name"] == "Anonymous" and got["r3"]["app_id"] == "N/A"
    assert got["r3"]["review_date"] == "2024-01-01 12:00:00"
    assert got["r2"]["review_text"] is None and got["r2"]["rating"] is None
    assert got["r2"]["user_name"] is None and got["r2"]["review_date"] is None
    assert got["r1"]["source"] == "Google Play" and got["r1"]["bank_code"] == "B0"


def test_newest_n_per_app(spark):
    payloads, registry = frames(spark)
    got = [r["review_id"] for r in ingest.ingest_reviews(payloads, registry, n=1).collect()]
    assert sorted(got) == ["r3", "r7"]


def test_latest_copy_wins(spark):
    payloads, registry = frames(spark)
    later = T0 + datetime.timedelta(days=1)
    extra = spark.createDataFrame(
        [(2, "p2", "app.b1", "en", "et", later, later, '{"reviewId":"r8","content":"edited","at":"2023-11-03 09:00:00"}')],
        REVIEW_PAYLOADS)
    got = {r["review_id"]: r["review_text"] for r in ingest.ingest_reviews(payloads.union(extra), registry).collect()}
    assert got["r8"] == "edited"


def test_empty_bank_reported(spark):
    payloads, registry = frames(spark)
    raw = ingest.ingest_reviews(payloads, registry)
    counts = {r["bank_code"]: r["reviews"] for r in ingest.collected_per_bank(raw, registry).collect()}
    assert counts == {"B0": 3, "B1": 2, "B3": 0}
    missing = [r["bank_code"] for r in ingest.banks_without_reviews(raw, registry).collect()]
    assert missing == ["B3"]


def test_write_skipped_when_empty(spark, scratch):
    payloads, registry = frames(spark)
    raw = ingest.ingest_reviews(payloads, registry, lang="xx")
    assert write_raw_reviews(raw, f"{scratch}/never_written") is False


def test_app_info_defaults(spark):
    rows = [("app.b0", "en", "et", T0, '{"title":"Bank","score":4.2,"ratings":"12,345","reviews":7,"installs":"5,000,000+"}'),
            ("app.b1", "en", "et", T0, "{}"),
            ("app.b3", "en", "et", T0, '{"title":"x"')]
    info = {r["app_id"]: r for r in ingest.ingest_app_info(
        spark.createDataFrame(rows, APP_PAYLOADS), frames(spark)[1]).collect()}
    assert set(info) == {"app.b0", "app.b1"}
    assert info["app.b0"]["ratings"] is None and info["app.b0"]["reviews"] == 7
    assert info["app.b1"]["title"] == "N/A" and info["app.b1"]["score"] == 0.0


def test_sample_labels_and_order(spark):
    rows = [
        ("app.b0", "en", "et", '{"reviewId":"a","content":"%s","score":0.5,"at":"2023-12-05T10:00:00"}' % ("x" * 250)),
        ("app.b0", "en", "et", '{"reviewId":"b","content":null,"score":null,"at":"2023-12-05 10:00:00"}'),
        ("app.b0", "en", "et", '{"reviewId":"c","content":"short","score":3.7,"at":"bad"}'),
        ("app.b0", "en", "et", '{"reviewId":"d","content":"new","score":5}'),
    ]
    payloads = spark.createDataFrame([(1, "p1", pkg, lang, country, T0, T0, p) for pkg, lang, country, p in rows],
                                     REVIEW_PAYLOADS)
    registry = frames(spark)[1]
    timed = ingest.ingest_reviews_timed(payloads, registry)
    got = [(r["rank"], r["review_id"], r["stars"], r["preview"]) for r in ingest.sample_reviews(timed, n=4).collect()]
    assert [g[1] for g in sorted(got)] == ["d", "a", "b", "c"]
    labels = {g[1]: (g[2], g[3]) for g in got}
    assert labels["a"] == ("", "x" * 200 + "...")
    assert labels["b"] == (None, None)
    assert labels["c"] == ("⭐⭐⭐", "short...")
    head = [r["review_id"] for r in ingest.head_reviews(timed, n=2).collect()]
    assert head == ["d", "a"]
