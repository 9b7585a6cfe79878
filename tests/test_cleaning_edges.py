"""Edge rows of the cleaning rules, one raw record at a time."""

import datetime

import pytest
from pyspark.sql import functions as F

from storelens.operators import cleaning, distributions, quality, reports
from storelens.schemas import RAW_REVIEW_COLUMNS

BASE = {
    "review_id": "r1", "review_text": "ok", "rating": "5", "review_date": "2024-03-01 10:00:00",
    "user_name": "u", "thumbs_up": "1", "reply_content": None, "bank_code": "B0",
    "bank_name": "Bank 0", "app_id": "4.1", "source": "store",
}

# (overrides, expected fate, expected processed values)
CASES = [
    ({"review_text": "  good \t\n app "}, "kept", {"review_text": "good app", "text_length": 8}),
    ({"review_text": "a \u001f　b"}, "kept", {"review_text": "a b"}),
    ({"review_text": "​"}, "kept", {"text_length": 1}),
    ({"review_text": "ሰላም \U0001F44D\U0001F3FD"}, "kept", {"text_length": 6}),
    ({"review_text": " N/A "}, "kept", {"review_text": "N/A"}),
    ({"review_text": "none"}, "kept", {"review_text": "none"}),
    ({"review_text": "None"}, "missing", None),
    ({"review_text": ""}, "missing", None),
    ({"review_text": " \t "}, "empty", None),
    ({"review_text": " ", "rating": "9"}, "empty", None),
    ({"review_text": " ", "bank_name": None}, "missing", None),
    ({"rating": "0"}, "invalid", None),
    ({"rating": "6"}, "invalid", None),
    ({"rating": "1"}, "kept", {}),
    ({"rating": "4.5"}, "kept", {"rating": 4.5}),
    ({"rating": "five"}, "missing", None),
    ({"user_name": "NA", "thumbs_up": None}, "kept", {"user_name": "Anonymous", "thumbs_up": 0}),
    ({"thumbs_up": "4.0"}, "kept", {"thumbs_up": 4}),
    ({"review_date": "2024-02-30"}, "kept", {"review_date": None, "review_year": None}),
    ({"review_date": "2023-12-31 23:30:00-05:00"}, "kept",
     {"review_date": datetime.date(2023, 12, 31), "review_year": 2023, "review_month": 12}),
]


def raw_frame(spark, rows):
    data = [tuple({**BASE, **r}.get(c) for c in RAW_REVIEW_COLUMNS) for r in rows]
    return spark.createDataFrame(data, ", ".join(f"{c} string" for c in RAW_REVIEW_COLUMNS))


@pytest.mark.parametrize("overrides,fate,expected", CASES)
def test_edge_row(spark, overrides, fate, expected):
    raw = raw_frame(spark, [overrides])
    assert cleaning.validate_records(raw).first()["fate"] == fate
    out = cleaning.preprocess(raw).collect()
    if fate != "kept":
        assert out == []
        return
    (row,) = out
    for key, value in expected.items():
        assert row[key] == value, key


def test_duplicates_survive(spark):
    raw = raw_frame(spark, [{}, {}])
    assert cleaning.preprocess(raw).count() == 2


@pytest.mark.parametrize("dropped,grade", [(4, "EXCELLENT"), (5, "GOOD"), (9, "GOOD"), (10, "NEEDS ATTENTION")])
def test_grade_edges(spark, dropped, grade):
    rows = [{"rating": "0"}] * dropped + [{}] * (100 - dropped)
    report = quality.quality_report(raw_frame(spark, rows)).first()
    assert report["quality_grade"] == grade
    assert report["final_count"] == 100 - dropped


def test_no_rows(spark):
    report = quality.quality_report(raw_frame(spark, [])).first()
    assert report["original_count"] == 0 and report["final_count"] == 0
    assert report["retention_rate"] is None and report["quality_grade"] is None
    assert report["length_median"] is None


def test_funnel_attributes_first_failure(spark):
    rows = [{"review_text": None, "rating": "9"}, {"review_text": " ", "rating": "9"}, {"rating": "9"}, {}]
    f = quality.cleaning_funnel(raw_frame(spark, rows)).first()
    assert (f["rows_removed_missing"], f["empty_reviews_removed"], f["invalid_ratings_removed"],
            f["final_count"]) == (1, 1, 1, 1)
    assert f["count_after_missing"] == 3 and f["count_after_cleaning"] == 2


def test_nulls_sort_last(spark):
    rows = [{"bank_code": None, "review_id": "a"}, {"review_date": None, "review_id": "b"},
            {"review_id": "c"}]
    ordered = [r["review_id"] for r in cleaning.sort_reviews(cleaning.preprocess(raw_frame(spark, rows))).collect()]
    assert ordered == ["c", "b", "a"]


def test_exact_median(spark):
    rows = [{"review_text": "x" * n} for n in (1, 2, 3, 10)]
    stats = reports.text_length_stats(cleaning.preprocess(raw_frame(spark, rows))).first()
    assert stats["length_median"] == 2.5


def test_equal_lengths_fall_in_middle_bin(spark):
    processed = cleaning.preprocess(raw_frame(spark, [{}, {}, {}]))
    hist = distributions.length_histogram(processed).where(F.col("reviews") > 0).collect()
    assert [(r["bin"], r["reviews"], r["bin_lo"], r["bin_hi"]) for r in hist] == [(25, 3, 2.0, 2.02)]
    assert distributions.length_kde(processed).count() == 0


def test_missing_required_column_fails_cleanly(spark):
    raw = raw_frame(spark, [{}]).drop("rating")
    with pytest.raises(ValueError, match="rating"):
        cleaning.preprocess(raw)


def test_optional_columns_left_out(spark):
    raw = raw_frame(spark, [{}]).drop("source").select("review_text", "bank_name", "rating", "user_name",
                                                        "thumbs_up", "reply_content", "bank_code", "review_date")
    out = cleaning.preprocess(raw)
    assert "source" not in out.columns and "review_id" not in out.columns
    assert out.count() == 1


def test_small_helpers(spark):
    from storelens.functions.text import text_or_empty
    from storelens.functions.values import rounded_percent

    df = spark.createDataFrame([(None, 1, 16), ("x", 5, 0)], "t string, a int, b int")
    got = df.select(text_or_empty(F.col("t")).alias("t"), rounded_percent(F.col("a"), F.col("b")).alias("p")).collect()
    assert [(r["t"], r["p"]) for r in got] == [("", 6.25), ("x", None)]
    raw = raw_frame(spark, [{}, {"bank_code": "B1"}])
    assert reports.row_count(reports.filter_bank(cleaning.preprocess(raw), "B1")).first()["rows"] == 1


def test_caller_date_format(spark):
    raw = raw_frame(spark, [{"review_date": "01/03/2024 10:00", "review_id": "a"},
                            {"review_date": "2024-03-01 10:00:00", "review_id": "b"}])
    iso = {r["review_id"]: r["review_date"] for r in cleaning.preprocess(raw).collect()}
    dmy = {r["review_id"]: r["review_date"] for r in cleaning.preprocess(raw, date_format="dd/MM/yyyy HH:mm").collect()}
    assert iso == {"a": None, "b": datetime.date(2024, 3, 1)}
    assert dmy == {"a": datetime.date(2024, 3, 1), "b": None}
