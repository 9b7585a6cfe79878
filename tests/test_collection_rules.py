"""Boundary rules of the collection reports, on rows built here."""

import datetime

from storelens.operators import apps
from storelens.schemas import APP_PAYLOADS, FETCH_RUNS, REVIEW_PAYLOADS

T0 = datetime.datetime(2024, 5, 1, 8, 0, 0)
H = datetime.timedelta(hours=1)


def test_listing_versions_treat_absent_and_null_alike(spark):
    snaps = ['{"title":"A","installs":"1+","version":"1"}',
             '{"title":"A","installs":"1+","version":"1"}',
             '{"title":"A","installs":"1+","version":"2"}',
             '{"title":"A","installs":"1+"}',
             '{"title":"A","installs":"1+","version":null}',
             '{"title":"A","installs":"1+","version":"1"}']
    rows = [("app.a", "en", "et", T0 + i * H, p) for i, p in enumerate(snaps)]
    rows.append(rows[0])  # a landed copy counts once
    got = [(r["valid_from"], r["valid_to"], r["app_version"], r["snapshots"])
           for r in apps.app_metadata_versions(spark.createDataFrame(rows, APP_PAYLOADS)).orderBy("valid_from").collect()]
    assert got == [(T0, T0 + 2 * H, "1", 2), (T0 + 2 * H, T0 + 3 * H, "2", 1),
                   (T0 + 3 * H, T0 + 5 * H, None, 2), (T0 + 5 * H, None, "1", 1)]


def runs_frame(spark, rows):
    # (run_id, status, requested)
    data = [(r, "app.a", "en", "et", "NEWEST", req, T0, None if st == "stopped" else T0 + H, 1, st, None)
            for r, st, req in rows]
    return spark.createDataFrame(data, FETCH_RUNS)
