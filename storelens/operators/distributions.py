"""Chart data for review length: shared-edge histogram and density curve.

Both start from review counts per (bank code, length). That table is
bounded by banks x distinct lengths, whatever the row count. It is written
once to the shared checkpoint folder and every later step (bounds, bins,
bandwidths, kernels) reads that small table, so the reviews are scanned and
shuffled once instead of once per branch of the plan.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, functions as F

from storelens.session import materialize

BINS = 50
GRID_POINTS = 200


def length_counts(processed: DataFrame) -> DataFrame:
    """Rows per (bank_code, text_length), null bank codes left out."""
    return (processed.where(F.col("bank_code").isNotNull())
            .groupBy("bank_code", "text_length").agg(F.count(F.lit(1)).alias("n")))


def _bounds(counts: DataFrame) -> DataFrame:
    # A global aggregate: exactly one row, so joining it never grows.
    return counts.agg(F.min("text_length").alias("lo"), F.max("text_length").alias("hi"))


def length_histogram(processed: DataFrame, bins: int = BINS) -> DataFrame:
    """Shared-edge length histogram per bank; see :func:`histogram_from_counts`."""
    return histogram_from_counts(materialize(length_counts(processed)), bins)


def histogram_from_counts(counts: DataFrame, bins: int = BINS) -> DataFrame:
    """``bins`` equal-width length bins per bank on edges shared by all banks.

    The bin index is integer arithmetic, so a value on an inner edge goes to
    the upper bin and the maximum to the last one. When every length is the
    same the range is that value +- 0.5 and all rows fall in the middle bin.
    Empty bins are listed with zero reviews.
    """
    bounds = _bounds(counts)
    lo, hi = F.col("lo"), F.col("hi")
    span = hi - lo
    x = F.col("text_length")
    # Both operands are integers far below 2^53, so the floor of the
    # correctly rounded quotient equals exact integer division.
    b = F.when(span == 0, F.lit(bins // 2)).otherwise(
        F.least(F.lit(bins - 1), F.floor((x - lo) * F.lit(bins) / span))
    ).cast("int")
    binned = (counts.crossJoin(bounds).withColumn("bin", b)
              .groupBy("bank_code", "bin").agg(F.sum("n").alias("reviews")))
    banks = counts.select("bank_code").distinct()
    grid = banks.crossJoin(bounds).select(
        "bank_code", "lo", "hi", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    lo_edge = F.when(span == 0, lo - 0.5).otherwise(lo.cast("double"))
    width = F.when(span == 0, F.lit(1.0)).otherwise(span.cast("double"))
    return (
        grid.join(binned, ["bank_code", "bin"], "left")
        .select(
            "bank_code", F.col("bin").cast("int").alias("bin"),
            (lo_edge + F.col("bin") * width / bins).alias("bin_lo"),
            (lo_edge + (F.col("bin") + 1) * width / bins).alias("bin_hi"),
            F.coalesce(F.col("reviews"), F.lit(0)).cast("long").alias("reviews"),
        )
    )


def length_kde(processed: DataFrame, bins: int = BINS, points: int = GRID_POINTS) -> DataFrame:
    """Length density curve per bank; see :func:`kde_from_counts`."""
    return kde_from_counts(materialize(length_counts(processed)), bins, points)


def kde_from_counts(counts: DataFrame, bins: int = BINS, points: int = GRID_POINTS) -> DataFrame:
    """Gaussian density of length per bank, scaled to histogram counts.

    Bandwidth follows Scott's rule, h = s * n^(-1/5), with s the sample
    standard deviation; the curve is evaluated at ``points`` evenly spaced
    lengths from the global minimum to maximum and multiplied by the bin
    width. Banks with fewer than two rows or no spread give no rows.

    Each (bank, length, count) row is expanded to its kernel contribution at
    every grid point and summed with partial aggregation, so the work grows
    with banks x distinct lengths x points, not with rows.
    """
    bounds = _bounds(counts)
    x = F.col("text_length").cast("double")
    n = F.col("n").cast("double")
    # Two-pass weighted variance (mean first) avoids cancellation.
    means = counts.groupBy("bank_code").agg(
        F.sum("n").alias("rows"), (F.sum(x * n) / F.sum(n)).alias("mean"))
    spread = (counts.join(means, "bank_code")
              .groupBy("bank_code", "rows")
              .agg(F.sum(n * (x - F.col("mean")) * (x - F.col("mean"))).alias("ss")))
    params = (spread
              .where((F.col("rows") >= 2) & (F.col("ss") > 0))
              .select("bank_code",
                      (F.sqrt(F.col("ss") / (F.col("rows") - 1))
                       * F.pow(F.col("rows").cast("double"), F.lit(-0.2))).alias("h")))
    lo, hi = F.col("lo").cast("double"), F.col("hi").cast("double")
    width = (hi - lo) / bins
    grid_x = lo + F.col("point") * (hi - lo) / (points - 1)
    expanded = (counts.join(params, "bank_code").crossJoin(bounds)
                .select("bank_code", "text_length", "n", "h", "lo", "hi",
                        F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point")))
    z = (grid_x - F.col("text_length")) / F.col("h")
    contribution = F.col("n") * F.exp(-0.5 * z * z) / (F.col("h") * math.sqrt(2 * math.pi))
    return (expanded
            .groupBy("bank_code", "point", "lo", "hi")
            .agg(F.sum(contribution).alias("raw"))
            .select("bank_code", F.col("point").cast("int").alias("point"),
                    grid_x.alias("x"), (width * F.col("raw")).alias("density")))


def chart_data(processed: DataFrame) -> DataFrame:
    """The data behind the exploration charts as one long table.

    Columns: chart, series, x, y. Charts are ``rating_counts`` (x = rating),
    ``bank_code_counts`` (series = bank code), ``length_histogram`` (x = bin
    lower edge, y = reviews) and ``length_kde`` (x = length, y = density).
    All four derive from one materialised count table per (bank code,
    rating, length), so the reviews are read once.
    """
    cube = materialize(processed.groupBy("bank_code", "rating", "text_length")
                       .agg(F.count(F.lit(1)).alias("n")))
    ratings = cube.groupBy("rating").agg(F.sum("n").alias("n")).select(
        F.lit("rating_counts").alias("chart"), F.lit("all").alias("series"),
        F.col("rating").alias("x"), F.col("n").cast("double").alias("y"))
    banked = cube.where(F.col("bank_code").isNotNull())
    banks = banked.groupBy("bank_code").agg(F.sum("n").alias("n")).select(
        F.lit("bank_code_counts").alias("chart"), F.col("bank_code").alias("series"),
        F.lit(None).cast("double").alias("x"), F.col("n").cast("double").alias("y"))
    counts = banked.groupBy("bank_code", "text_length").agg(F.sum("n").alias("n"))
    hist = histogram_from_counts(counts).select(
        F.lit("length_histogram").alias("chart"), F.col("bank_code").alias("series"),
        F.col("bin_lo").alias("x"), F.col("reviews").cast("double").alias("y"))
    kde = kde_from_counts(counts).select(
        F.lit("length_kde").alias("chart"), F.col("bank_code").alias("series"),
        F.col("x"), F.col("density").alias("y"))
    return ratings.unionByName(banks).unionByName(hist).unionByName(kde)
