"""Reports over the made-up tables, with results worked out by hand."""

import datetime
import math

import pytest

from storelens.plans import  eda, exports, text
from tests import made_up
from tests.made_up import at

DAY = datetime.date
WRITTEN = at(1, 9)


@pytest.fixture(scope="module")
def tables(spark, scratch):
    return made_up.write(spark, f"{scratch}/made_up")


def test_missing_profile(spark, tables):
    found = {r["column_name"]: (r["null_count"], r["null_pct"]) for r in exports.missing_profile(spark, tables).collect()}
    assert {c: v for c, v in found.items() if v[0]} == {
        "review_text": (1, 12.5), "user_name": (2, 25.0), "reply_content": (8, 100.0)}


def test_density_of_two_lengths(spark, tables):
    # Bank A has texts of 8 and 9 characters, the shared axis runs from 3 to 9 in 50 bins.
    width = math.sqrt(0.5) * 2 ** -0.2
    bell = lambda z: math.exp(-z * z / 2) / math.sqrt(2 * math.pi)
    found = {(r["bank_code"], r["point"]): (r["x"], r["density"]) for r in exports.length_kde(spark, tables).collect()}
    assert {bank for bank, _ in found} == {"A"} and len(found) == 200
    assert found["A", 199] == pytest.approx((9, 6 / 50 / width * (bell(0) + bell(1 / width))))
    assert found["A", 0] == pytest.approx((3, 6 / 50 / width * (bell(5 / width) + bell(6 / width))))


def test_charts_join_collected_and_exported_reviews(spark, tables):
    rows = [tuple(r) for r in eda.eda_chart_data(spark, tables).collect()]
    assert {r[1:] for r in rows if r[0] == "rating_counts"} == {("all", 5.0, 2.0), ("all", 4.0, 2.0), ("all", 1.0, 2.0)}
    assert {r[1:] for r in rows if r[0] == "bank_code_counts"} == {("A", None, 4.0), ("B", None, 2.0)}
    assert [r[1:] for r in rows if r[0] == "store_scores"] == [("A", 3.5, 10.0)]
    assert sum(r[3] for r in rows if r[0] == "length_histogram") == 6
