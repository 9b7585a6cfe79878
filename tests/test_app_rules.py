"""Boundary rules of the app metadata reports, on rows built here."""

import datetime

from storelens.operators import apps, current
from storelens.schemas import APP_PAYLOADS, APP_REGISTRY, REVIEW_PAYLOADS

T0 = datetime.datetime(2024, 5, 1, 8, 0, 0)
H = datetime.timedelta(hours=1)


def test_install_labels(spark):
    labels = ["1,000,000+", "1000+", "5+", "1,00+", "10 +", "1,000,000", "Free", "0+"]
    rows = [("app.a", "en", "et", T0, '{"installs":"%s"}' % lab) for lab in labels]
    rows += [("app.a", "en", "et", T0, '{"installs":null}'), ("app.a", "en", "et", T0, "{}")]
    got = {r["installs"]: (r["snapshots"], r["lower_bound"])
           for r in apps.installs_lower_bound(spark.createDataFrame(rows, APP_PAYLOADS)).collect()}
    assert got == {"1,000,000+": (1, 1000000), "1000+": (1, 1000), "5+": (1, 5), "1,00+": (1, None),
                   "10 +": (1, None), "1,000,000": (1, None), "Free": (1, None), "0+": (1, 0)}


def test_daily_history_takes_the_last_snapshot(spark):
    rows = [("app.a", "en", "et", T0, '{"score":4.0,"ratings":10,"reviews":"12,345"}'),
            ("app.a", "en", "et", T0 + H, '{"score":4.5,"ratings":"12,345","reviews":3}'),
            ("app.a", "en", "et", T0 + 30 * H, '{"score":null}'),
            ("app.a", "fr", "et", T0 + 2 * H, '{"score":1.0}')]
    history = apps.app_score_history(spark.createDataFrame(rows, APP_PAYLOADS))
    got = [tuple(r) for r in history.orderBy("fetch_day").collect()]
    assert got == [("app.a", datetime.date(2024, 5, 1), 2, 4.5, None, 3),
                   ("app.a", datetime.date(2024, 5, 2), 1, None, None, None)]
    (change,) = apps.app_score_changes(history).collect()
    assert change["prev_day"] == datetime.date(2024, 5, 1) and change["score_change"] is None


def test_store_histogram_rules(spark):
    registry = spark.createDataFrame([("A", "app.a", "Bank A"), ("B", "app.b", "Bank B"),
                                      ("C", "app.c", "Bank C"), ("D", "app.d", "Bank D")], APP_REGISTRY)
    snaps = spark.createDataFrame([
        ("app.a", "en", "et", T0, '{"histogram":[1,0,0,1,2]}'),
        ("app.a", "en", "et", T0 - H, '{"histogram":[9,9,9,9,9]}'),
        ("app.b", "en", "et", T0, '{"histogram":[1,2,3]}'),
        ("app.c", "en", "et", T0, '{"histogram":[0,0,0,0,0]}'),
    ], APP_PAYLOADS)
    payloads = spark.createDataFrame(
        [(1, "p", "app.a", "en", "et", T0, T0, '{"reviewId":"r%d","score":%s}' % (i, s))
         for i, s in enumerate(["5", "5", "4", "4.5", "null"])], REVIEW_PAYLOADS)
    cur = current.current_reviews(payloads, registry)
    got = {(r["package_id"], r["stars"]): tuple(r)[2:]
           for r in apps.store_histogram_vs_collected(cur, snaps, registry).collect()}
    assert got[("app.a", 1)] == (1, 0.25, 0, 0.0)
    assert got[("app.a", 5)] == (2, 0.5, 2, 2 / 3)
    assert got[("app.b", 3)] == (None, None, 0, None)
    assert got[("app.c", 2)] == (0, None, 0, None)
    assert got[("app.d", 4)] == (None, None, 0, None)
