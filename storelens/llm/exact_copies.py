"""Exact deduplication that stays balanced when one text fills much of the table.

Texts are combined in three steps, each of which compares whole texts: every
map task merges the copies it sees, salted groups merge those results, and
the salt winners of a text are combined globally. Only digests that many
documents share are salted, so all other texts cross the network once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, functions as F

from storelens.llm.stored import numbered, stored


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def exact_copies(docs: DataFrame, salts: int = 16, hot_share: float = 0.001,
                 digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """Which document stands for each group of equal texts.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Texts
    are equal when identical; null counts as the empty text. The largest
    ``doc_id`` of a group stays. A digest held by more than ``hot_share`` of
    all rows is spread over ``salts`` groups; there are at most
    ``1 / hot_share`` of those, so their list is broadcast.

    Returns one row per input row: doc_id, keep_id, group_size, kept,
    text_sha256. Rows that repeat a ``doc_id`` count as copies and share one
    verdict. A row without id stays only if its whole group has no id. No
    rows give no rows. Two different texts with one digest raise an error.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.withColumn("digest", digest(F.col("text")))
    keys = stored(rows.select("doc_id", "digest"), "text_digests")
    bound = keys.count() * hot_share
    hot = F.broadcast(keys.groupBy("digest").count().where(F.col("count") > bound)
                      .select("digest", F.lit(True).alias("hot")))

    def salted(df: DataFrame) -> DataFrame:
        salt = F.when(F.col("hot"), F.pmod(F.xxhash64("doc_id"), F.lit(salts))).otherwise(F.lit(0)).cast("long")
        return df.join(hot, "digest", "left").withColumn("salt", salt)

    groups = (salted(rows).groupBy("digest", "salt", "hot", "text")
              .agg(F.max("doc_id").alias("last_id"), F.count("*").alias("n")))
    # A text that is not salted is complete by now and needs no further
    # comparison; salt winners are compared once more, with their texts.
    winner_text = F.when(F.col("hot"), F.col("text"))
    winners = groups.select("digest", "hot", "last_id", "n", winner_text.alias("text"))
    classes = winners.groupBy("digest").agg(
        F.max("last_id").alias("keep_id"), F.sum("n").alias("group_size"), F.max("hot").alias("hot"),
        F.min("text").alias("low"), F.max("text").alias("high"),
        F.count(F.when(F.col("hot").isNull(), 1)).alias("texts"))
    clash = (F.col("low") != F.col("high")) | (F.col("texts") > 1)
    classes = classes.select(
        "digest", "keep_id",
        F.when(F.coalesce(clash, F.lit(False)),
               F.raise_error(F.lit("two different texts share a digest")).cast("long"))
        .otherwise(F.col("group_size")).alias("group_size"),
        F.explode(F.when(F.col("hot"), F.sequence(F.lit(0).cast("long"), F.lit(salts - 1).cast("long")))
                  .otherwise(F.array(F.lit(0).cast("long")))).alias("salt"))
    return (salted(keys).join(classes, ["digest", "salt"])
            .select("doc_id", "keep_id", "group_size",
                    F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                    F.col("digest").alias("text_sha256")))


def without_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with exactly one row of each group of equal texts, all columns kept.

    The largest ``doc_id`` stays, and one row of it if the id repeats; a row
    without id stays only if its whole group has no id.
    """
    rows = numbered(docs)
    kept = exact_copies(rows.select(F.struct("doc.doc_id", "row").alias("doc_id"), "doc.text")).where("kept")
    return rows.join(kept.select("doc_id.row"), "row", "left_semi").select("doc.*")
