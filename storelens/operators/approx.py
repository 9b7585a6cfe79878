"""Approximate summaries and sampling for very large review volumes."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

QUANTILES = (0.1, 0.5, 0.9)


def approx_distinct_reviewers(processed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct reviewer names per bank and month.

    Groups are exact; only the distinct count is estimated, from a sketch
    of fixed size per group, merged map-side.
    """
    dated = processed.where(F.col("bank_code").isNotNull() & F.col("review_date").isNotNull())
    return dated.groupBy("bank_code", "review_year", "review_month").agg(
        F.approx_count_distinct("user_name", rsd).alias("reviewers"))


def approx_length_quantiles(processed: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Greenwald-Khanna quantiles of text length per bank (rank error 1/accuracy)."""
    q = F.percentile_approx("text_length", list(QUANTILES), accuracy)
    return (processed.groupBy("bank_code")
            .agg(F.count(F.lit(1)).alias("reviews"), q.alias("q"))
            .select("bank_code", "reviews",
                    *[F.col("q")[i].cast("int").alias(name)
                      for i, name in enumerate(("p10", "p50", "p90"))]))


def stratified_sample(rows: DataFrame, fraction: float = 0.01, seed: int = 17,
                      record: tuple[str, ...] = ("export_file", "line_no")) -> DataFrame:
    """Each row kept independently with probability ``fraction``.

    The same fraction in every bank makes the sample stratified. The draw is
    a hash of ``seed``, the columns that identify the ``record`` and, for a
    record that was read several times, the number of the copy. So the same
    rows come back however the table is laid out. Only the identifying
    columns are shuffled before the draw.
    """
    copy = F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies"))).alias("copy")
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *record, "copy"), 11) / float(1 << 53)
    drawn = (rows.groupBy(*record).agg(F.count("*").alias("copies")).select(*record, copy).where(draw < fraction)
             .groupBy(*[F.col(c).alias(f"drawn_{c}") for c in record]).agg(F.count("*").alias("taken")))
    same = [F.col(c).eqNullSafe(F.col(f"drawn_{c}")) for c in record]
    return (rows.join(drawn, same).dropDuplicates(list(record))
            .select(*rows.columns, F.explode(F.sequence(F.lit(1).cast("long"), F.col("taken")))).drop("col"))
