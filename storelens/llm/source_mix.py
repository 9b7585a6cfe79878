"""Mixing document sources to target weights by repeating and thinning documents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from storelens.llm.stored import stored

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of runs without ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], most_repeats: float) -> DataFrame:
    """Words to take from each source (source, source_size, target).

    ``sizes`` has one row per source with its size in words. Sources in code
    point order, null last, weigh ``weights``, repeating. All targets add up
    to all sizes. None exceeds ``most_repeats`` times its source; the excess
    is shared by weight among the others. Capped sources are those with the
    least room per weight, so one ordered pass finds the common level.
    """
    everything = Window.partitionBy()
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    by_room = Window.orderBy("room", "place").rowsBetween(Window.unboundedPreceding, -1)
    ranked = (sizes.withColumn("place", place)
              .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                                                 ((F.col("place") - 1) % len(weights) + 1).cast("int")))
              .withColumn("cap", F.col("source_size") * float(most_repeats))
              .withColumn("room", F.col("cap") / F.col("weight")))
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(by_room), F.lit(0.0))
    heavy = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(by_room), F.lit(0.0))
    levels = ranked.withColumn("level", left / heavy)
    common = F.max(F.when(F.col("room") > F.col("level"), F.col("level"))).over(everything)
    return levels.select("source", "source_size",
                         F.coalesce(F.least("cap", common * F.col("weight")), F.col("cap")).alias("target"))


def source_mix(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most_repeats: float = 3.0,
               seed: int = 20) -> DataFrame:
    """How often each document is taken so that sources reach their targets.

    ``docs`` needs doc_id, text and source. Returns one row per input row:
    ``doc`` (a struct of all its columns), size (words), source_size, target
    (of its source) and copies. With ``rate = target / source_size``, a
    document is taken ``floor(rate)`` times, and once more with the rest as
    probability, decided by a hash of ``seed`` and ``doc_id``; reruns agree.
    Null is a source of its own. A source without words gets nothing. Rows
    that repeat a ``doc_id`` are treated alike; no rows give no rows.

    Sizes are summed per task before the shuffle, and the stored table of
    targets has one small row per source, so Spark itself decides from its
    size whether to broadcast it.
    """
    sized = docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("doc"),
                        docs["source"].alias("source"), word_count(docs["text"]).alias("size"))
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = stored(source_targets(sizes, weights, most_repeats).withColumnRenamed("source", "name"),
                     "source_targets")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("doc.doc_id")), 11) / float(1 << 53)
    return (sized.join(targets, sized["source"].eqNullSafe(targets["name"]))
            .select("doc", "size", "source_size", "target",
                    (F.floor(rate) + F.when(draw < rate - F.floor(rate), 1).otherwise(0)).alias("copies")))


def mixed(docs: DataFrame, **settings) -> DataFrame:
    """``docs`` with each document repeated as often as ``source_mix`` takes it."""
    return (source_mix(docs, **settings).where("copies > 0")
            .select("doc", F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies")))).select("doc.*"))
