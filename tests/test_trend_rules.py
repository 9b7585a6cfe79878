"""Calendar rules of the trend reports, on rows built here."""

import datetime

from storelens.operators import trends
from storelens.schemas import PROCESSED_REVIEWS

D = datetime.date


def processed(spark, rows):
    # (bank_code, day, rating)
    data = [(f"r{i}", "t", rating, day, day.year if day else None, day.month if day else None, bank, "Bank",
             "u", 0, 1, "s") for i, (bank, day, rating) in enumerate(rows)]
    return spark.createDataFrame(data, PROCESSED_REVIEWS)


def test_rolling_window_spans_calendar_days(spark):
    df = processed(spark, [("A", D(2024, 1, 1), 1.0), ("A", D(2024, 1, 30), 5.0), ("A", D(2024, 1, 31), 3.0),
                           ("A", D(2024, 1, 31), 3.0), ("A", None, 1.0), (None, D(2024, 1, 31), 1.0)])
    got = {r["day"]: (r["window_reviews"], r["avg_rating_30d"]) for r in trends.rolling_rating_average(df).collect()}
    assert got == {D(2024, 1, 1): (1, 1.0), D(2024, 1, 30): (2, 3.0), D(2024, 1, 31): (3, 11 / 3)}


def test_weeks_start_on_monday(spark):
    df = processed(spark, [("A", D(2024, 1, 7), 4.0), ("A", D(2024, 1, 8), 2.0), ("A", D(2024, 1, 14), 4.0)])
    got = {r["week_start"]: (r["reviews"], r["avg_rating"]) for r in trends.weekly_review_volume(df).collect()}
    assert got == {D(2024, 1, 1): (1, 4.0), D(2024, 1, 8): (2, 3.0)}


def test_equal_averages_share_a_rank(spark):
    df = processed(spark, [("A", D(2024, 1, 2), 4.0), ("A", D(2024, 1, 3), 2.0),
                           ("B", D(2024, 1, 5), 3.0),
                           ("C", D(2024, 1, 9), 5.0),
                           ("D", D(2024, 1, 9), 1.0)])
    got = {r["bank_code"]: r["rank"] for r in trends.monthly_bank_ranking(df).collect()}
    assert got == {"C": 1, "A": 2, "B": 2, "D": 4}


def test_low_share(spark):
    df = processed(spark, [("A", D(2024, 2, 1), 2.0), ("A", D(2024, 2, 2), 2.5), ("A", D(2024, 2, 3), 1.0),
                           ("A", D(2024, 2, 4), 5.0)])
    (row,) = trends.monthly_rating_trend(df).collect()
    assert (row["reviews"], row["low_share"], row["avg_rating"]) == (4, 0.5, 2.625)
