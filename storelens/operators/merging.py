"""Freshly collected reviews and old exported ones in one table."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from storelens.schemas import PROCESSED_COLUMNS


def merge_exports(collected: DataFrame, exported: DataFrame) -> DataFrame:
    """All ``collected`` reviews, and the ``exported`` ones that were not collected, each once.

    Both are processed reviews; ``exported`` also has export_file and line_no.
    Of exported records with one review id the one with most helpful votes
    stays, then the first by file and line. Records without an id are
    different reviews, unless they were read from the same line. ``origin``
    tells where a row comes from.
    """
    ids = collected.select("review_id").where("review_id is not null").distinct()
    # A record without id stands for itself, so such records spread over all tasks.
    own = F.when(F.col("review_id").isNull(), F.struct("export_file", "line_no"))
    first = F.min(F.struct((-F.col("thumbs_up")).alias("votes"), "export_file", "line_no",
                           F.struct(*PROCESSED_COLUMNS).alias("row"))).alias("first")
    new = (exported.join(ids, "review_id", "left_anti").groupBy("review_id", own.alias("own")).agg(first)
           .select("first.row.*"))
    return (collected.select(*PROCESSED_COLUMNS, F.lit("collected").alias("origin"))
            .unionByName(new.withColumn("origin", F.lit("exported"))))
