"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F


def in_fold(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether a document belongs to one of ``folds`` parts cut by the CRC-32 of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds == fold, F.lit(False))


def first_by_hash(ids: DataFrame, rows: int) -> DataFrame:
    """At most ``rows`` rows of ``ids``, those with the least hash of ``doc_id``.

    Only about twice as many rows as wanted reach the sort, however many
    there are.
    """
    share = min(1.0, 2 * rows / max(ids.count(), 1))
    bound = min(int(-2 ** 63 + share * 2 ** 64), 2 ** 63 - 1)
    place = F.xxhash64("doc_id")
    return ids.where(place <= bound).orderBy(place, "doc_id").limit(rows)


def first_of_each(ids: DataFrame, group: str, rows: int) -> DataFrame:
    """At most ``rows`` different ids (``group``, doc_id) of every group, those with the least hash.

    A rare group keeps all of its ids. Only about twice as many rows as
    wanted of each group are shuffled, however many there are.
    """
    share = 2 * rows / F.col("n")
    sizes = ids.groupBy(group).agg(F.approx_count_distinct("doc_id").alias("n"))
    place = F.xxhash64("doc_id")
    likely = (ids.join(F.broadcast(sizes), group).where(place / float(2 ** 64) + 0.5 <= share)
              .select(group, "doc_id").distinct())
    rank = F.row_number().over(Window.partitionBy(group).orderBy(place, "doc_id"))
    return likely.withColumn("rank", rank).where(F.col("rank") <= rows).drop("rank")


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """Texts and 0/1 labels (text, label) of at most ``rows`` labelled documents.

    The choice follows a hash of ``doc_id``, so reruns agree. Labels other
    than 0 and 1 are ignored; of several labels for one document the largest
    counts. At most ``rows`` ids are broadcast.
    """
    usable = (labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull())
              .groupBy("doc_id").agg(F.max(label).cast("int").alias("label")))
    chosen = first_by_hash(usable, rows)
    return (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
            .join(F.broadcast(chosen), "doc_id").select("text", "label"))
