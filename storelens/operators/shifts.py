"""Days on which an app's average rating changed for good.

Ratings are summed by day first, so what has to be searched for one app
grows with the calendar and not with its reviews.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F


def best_stretches(n: np.ndarray, total: np.ndarray, squares: np.ndarray) -> list[int]:
    """First days of the consecutive stretches that describe an app's ratings best.

    Takes the number, sum and sum of squares of the ratings of each day. The
    squared differences from the average of each stretch, plus
    ``2 * variance * ln(reviews)`` for each stretch, are smallest. Ties go to
    fewer stretches, then to the earlier start of the first that differs.
    """
    days = len(n)
    n, total, squares = (np.concatenate([[0.0], np.cumsum(part)]) for part in (n, total, squares))
    spread = squares[-1] - total[-1] ** 2 / n[-1]
    penalty, near = 2 * spread / n[-1] * np.log(n[-1]), 1e-9 * (1 + spread)
    cost, stretches, following = np.zeros(days + 1), np.zeros(days + 1, int), np.full(days + 1, days)
    for day in reversed(range(days)):
        ends = np.arange(day + 1, days + 1)
        sums = total[ends] - total[day]
        each = squares[ends] - squares[day] - sums ** 2 / (n[ends] - n[day]) + penalty + cost[ends]
        tied = ends[each <= each.min() + near]
        tied = tied[stretches[tied] == stretches[tied].min()]
        following[day] = tied[0]
        cost[day], stretches[day] = each[tied[0] - day - 1], 1 + stretches[tied[0]]
    starts = [0]
    while following[starts[-1]] < days:
        starts.append(int(following[starts[-1]]))
    return starts


def _stretch_of_each_day(days: pd.DataFrame) -> pd.DataFrame:
    days = days.sort_values("day", ignore_index=True)
    starts = best_stretches(*(days[c].to_numpy(float) for c in ("n", "total", "squares")))
    days["stretch"] = np.searchsorted(starts, np.arange(len(days)), side="right")
    return days


def rating_shifts(reviews: DataFrame) -> DataFrame:
    """Consecutive stretches of days with one average rating each, per app.

    ``reviews`` has package_id, review_at and rating; reviews without a time
    or with a rating outside 1 to 5 are left out. An app whose average never
    shifted has one row.
    """
    centred = F.col("rating") - 3  # smaller squares lose less precision
    days = (reviews.where(F.col("review_at").isNotNull() & F.col("rating").between(1, 5))
            .groupBy("package_id", F.to_date("review_at").alias("day"))
            .agg(F.count("*").alias("n"), F.sum(centred).alias("total"), F.sum(centred * centred).alias("squares")))
    cut = days.groupBy("package_id").applyInPandas(
        _stretch_of_each_day, "package_id string, day date, n long, total double, squares double, stretch long")
    average = 3 + F.sum("total") / F.sum("n")
    stretches = cut.groupBy("package_id", "stretch").agg(
        F.min("day").alias("from_day"), F.max("day").alias("to_day"), F.sum("n").alias("reviews"),
        average.alias("avg_rating"))
    before = F.lag("avg_rating").over(Window.partitionBy("package_id").orderBy("stretch"))
    return stretches.withColumn("rating_change", F.col("avg_rating") - before).drop("stretch")
