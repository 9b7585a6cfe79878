"""Release impact and collection gaps on small made-up histories."""

import datetime

from storelens.operators import apps


def day(n):
    return datetime.datetime(2024, 3, n)


def test_reviews_count_for_the_release_that_was_current(spark):
    snapshots = [(1, "1.0"), (3, "1.0"), (5, "1.1"), (5, "1.1"), (8, "1.0"), (9, "")]
    rows = [("app", "en", "et", day(d), f'{{"version": "{v}"}}') for d, v in snapshots]
    rows += [("app", "en", "et", day(6), '{"version": 7}'), ("app", "fr", "et", day(6), '{"version": "x"}'),
             ("other", "en", "et", day(6), '{"version": "x"}'), ("app", "en", "et", day(6), '{"version": "9')]
    payloads = spark.createDataFrame(rows, "package_id string, lang string, country string, "
                                           "fetched_at timestamp_ntz, payload string")
    reviews = spark.createDataFrame(
        [("app", at, r) for at, r in [(day(1), 5.0), (day(4), 3.0), (day(5), 1.0), (day(7), None), (None, 5.0)]]
        + [("app", datetime.datetime(2024, 2, 1), 5.0)], "package_id string, review_at timestamp_ntz, rating double")
    registry = spark.createDataFrame([("app",)], "package_id string")
    found = apps.release_impact(reviews, payloads, registry).orderBy("released_at").collect()
    assert [tuple(r)[1:] for r in found] == [(day(1), "1.0", 2, 4.0, None), (day(5), "1.1", 2, 1.0, -3.0),
                                             (day(8), "1.0", 0, None, None)]
