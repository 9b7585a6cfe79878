"""Data-quality reports over raw review records.

Each report is one aggregate pass: conditional counts (``count_if``) over
the evaluated rows instead of one filter and count per step, so a funnel
over any volume reads its input once and shuffles only partial counts.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, functions as F, types as T

from storelens.functions.tokens import MISSING_TOKENS, null_if_token
from storelens.functions.values import is_unreadable_date, is_unreadable_number, truncated_long
from storelens.operators.cleaning import (
    CRITICAL_COLUMNS, DATA_COLUMNS, FATE_EMPTY, FATE_INVALID, FATE_KEPT, FATE_MISSING,
    null_tokens, processed_columns, with_fate,
)
from storelens.operators.joins import bounded_broadcast


def _count_fate(fate: str) -> Column:
    return F.count_if(F.col("fate") == fate)


def _pct(part: Column, whole: Column) -> Column:
    return F.try_divide(part * F.lit(100.0), whole)


def quality_grade(original: Column, final: Column) -> Column:
    """EXCELLENT under 5% dropped, GOOD under 10%, else NEEDS ATTENTION.

    Integer comparison, so exactly 5% is GOOD and exactly 10% needs
    attention; no grade without input rows.
    """
    dropped = original - final
    return (
        F.when(original == 0, F.lit(None).cast("string"))
        .when(dropped * 100 < original * 5, F.lit("EXCELLENT"))
        .when(dropped * 100 < original * 10, F.lit("GOOD"))
        .otherwise(F.lit("NEEDS ATTENTION"))
    )


def cleaning_funnel(raw: DataFrame) -> DataFrame:
    """One row: input count, drops per first failure and the counts between."""
    ev = with_fate(raw)
    counts = ev.agg(
        F.count(F.lit(1)).alias("original_count"),
        _count_fate(FATE_MISSING).alias("rows_removed_missing"),
        _count_fate(FATE_EMPTY).alias("empty_reviews_removed"),
        _count_fate(FATE_INVALID).alias("invalid_ratings_removed"),
        _count_fate(FATE_KEPT).alias("final_count"),
    )
    return counts.select(
        "original_count", "rows_removed_missing",
        (F.col("original_count") - F.col("rows_removed_missing")).alias("count_after_missing"),
        "empty_reviews_removed",
        (F.col("original_count") - F.col("rows_removed_missing") - F.col("empty_reviews_removed"))
        .alias("count_after_cleaning"),
        "invalid_ratings_removed", "final_count",
    )


def quality_report(raw: DataFrame) -> DataFrame:
    """One-row report: funnel, retention, grade, date range and length summary.

    Rows are first counted per (fate, length of kept text) with the day
    range of each group, a table bounded by four fates times the distinct
    lengths. The report is one aggregate over that table, so the exact
    median merges compact per-length counts instead of every task's buffer.
    """
    ev = with_fate(raw)
    kept = F.col("fate") == FATE_KEPT
    shaped = processed_columns(ev, keep=["fate"])
    compact = shaped.groupBy("fate", F.when(kept, F.col("text_length")).alias("length")).agg(
        F.count(F.lit(1)).alias("n"),
        F.min(F.when(kept, F.col("review_date"))).alias("day_lo"),
        F.max(F.when(kept, F.col("review_date"))).alias("day_hi"))
    n = F.col("n")

    def count_of(fate: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("fate") == fate, n)), F.lit(0)).cast("long")

    length = F.col("length")
    agg = compact.agg(
        F.coalesce(F.sum(n), F.lit(0)).cast("long").alias("original_count"),
        count_of(FATE_MISSING).alias("rows_removed_missing"),
        count_of(FATE_EMPTY).alias("empty_reviews_removed"),
        count_of(FATE_INVALID).alias("invalid_ratings_removed"),
        count_of(FATE_KEPT).alias("final_count"),
        F.min("day_lo").alias("date_min"), F.max("day_hi").alias("date_max"),
        (F.sum(length * n) / F.sum(F.when(length.isNotNull(), n))).alias("length_mean"),
        F.percentile(length, 0.5, n).alias("length_median"),
        F.min(length).alias("length_min"), F.max(length).alias("length_max"),
    )
    o, m, e = F.col("original_count"), F.col("rows_removed_missing"), F.col("empty_reviews_removed")
    final = F.col("final_count")
    retention = _pct(final, o)
    return agg.select(
        "original_count", "rows_removed_missing", (o - m).alias("count_after_missing"),
        "empty_reviews_removed", (o - m - e).alias("count_after_cleaning"),
        "invalid_ratings_removed", "final_count",
        retention.alias("retention_rate"), (F.lit(100.0) - retention).alias("error_rate"),
        quality_grade(o, final).alias("quality_grade"),
        "date_min", "date_max",
        F.col("length_mean").cast("double").alias("length_mean"),
        F.col("length_median").cast("double").alias("length_median"),
        F.col("length_min").cast("int").alias("length_min"),
        F.col("length_max").cast("int").alias("length_max"),
    )


def cleaning_funnel_by_bank(raw: DataFrame) -> DataFrame:
    """The drop funnel per bank code (null code is its own group)."""
    ev = with_fate(raw)
    per_bank = ev.groupBy("bank_code").agg(
        F.count(F.lit(1)).alias("original_count"),
        _count_fate(FATE_MISSING).alias("removed_missing"),
        _count_fate(FATE_EMPTY).alias("removed_empty"),
        _count_fate(FATE_INVALID).alias("removed_invalid"),
        _count_fate(FATE_KEPT).alias("final_count"),
    )
    o, f = F.col("original_count"), F.col("final_count")
    return per_bank.withColumn("error_rate", _pct(o - f, o))


def date_range(raw: DataFrame) -> DataFrame:
    """Earliest and latest review day after the missing drop and at the end."""
    ev = with_fate(raw)
    shaped = processed_columns(ev, keep=["fate"])
    not_missing = F.col("fate") != FATE_MISSING
    kept = F.col("fate") == FATE_KEPT
    day = F.col("review_date")
    one = shaped.agg(
        F.count_if(not_missing).alias("n1"),
        F.min(F.when(not_missing, day)).alias("lo1"), F.max(F.when(not_missing, day)).alias("hi1"),
        F.count_if(kept).alias("n2"),
        F.min(F.when(kept, day)).alias("lo2"), F.max(F.when(kept, day)).alias("hi2"),
    )
    stages = F.array(
        F.struct(F.lit("after_missing").alias("stage"), F.col("n1").alias("rows"),
                 F.col("lo1").alias("date_min"), F.col("hi1").alias("date_max")),
        F.struct(F.lit("final").alias("stage"), F.col("n2").alias("rows"),
                 F.col("lo2").alias("date_min"), F.col("hi2").alias("date_max")),
    )
    return one.select(F.inline(stages))


def missing_profile(raw: DataFrame, tokens: Iterable[str] = MISSING_TOKENS) -> DataFrame:
    """Null count and percentage of every column after the token rule.

    One aggregate of per-column null counts, then unpivoted to long form,
    so columns without nulls still get a row.
    """
    df = null_tokens(raw, tokens=tokens)
    cols = df.columns
    one = df.agg(F.count(F.lit(1)).alias("__n"),
                 *[F.count_if(F.col(c).isNull()).alias(f"__c{i}") for i, c in enumerate(cols)])
    entries = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"__c{i}").alias("null_count"))
        for i, c in enumerate(cols)
    ])
    long = one.select("__n", F.inline(entries))
    return long.select(
        "column_name", "null_count",
        _pct(F.col("null_count"), F.col("__n")).alias("null_pct"),
    )


def critical_missing(raw: DataFrame, tokens: Iterable[str] = MISSING_TOKENS) -> DataFrame:
    """Null counts of the columns cleaning requires, only where above zero."""
    ev = with_fate(raw, tokens)
    nulls = {
        "review_text": F.col("review_text").isNull(),
        "rating": F.col("rating_value").isNull(),
        "bank_name": F.col("bank_name").isNull(),
    }
    one = ev.agg(*[F.count_if(nulls[c]).alias(c) for c in CRITICAL_COLUMNS])
    entries = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_count")) for c in CRITICAL_COLUMNS
    ])
    return one.select(F.inline(entries)).where(F.col("null_count") > 0)


def null_token_counts(raw: DataFrame, tokens: Iterable[str] = MISSING_TOKENS) -> DataFrame:
    """How often each missing token occurs in each raw data column.

    Each row contributes one entry per tokened field; only those entries
    are exploded, so the aggregate input stays small.
    """
    tokens = list(tokens)
    cols = [c for c in DATA_COLUMNS
            if c in raw.columns and isinstance(raw.schema[c].dataType, T.StringType)]
    entries = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("token")) for c in cols
    ])
    hits = F.filter(entries, lambda e: e["token"].isin(tokens))
    return (
        raw.select(F.inline(hits))
        .groupBy("column_name", "token")
        .agg(F.count(F.lit(1)).alias("fields"))
    )


def cast_failure_counts(raw: DataFrame, tokens: Iterable[str] = MISSING_TOKENS) -> DataFrame:
    """Present values of the typed columns that cannot be read, per column."""
    tokens = list(tokens)
    checks = {
        "rating": is_unreadable_number,
        "thumbs_up": is_unreadable_number,
        "review_date": is_unreadable_date,
    }
    entries = []
    for name, unreadable in checks.items():
        v = null_if_token(F.col(name).cast("string"), tokens)
        failed = F.when(unreadable(v), v)
        entries.append(F.struct(F.lit(name).alias("column_name"), F.count(v).alias("present"),
                                F.count(failed).alias("failures"),
                                F.count_distinct(failed).alias("distinct_failures")))
    # One aggregate without groups, so an empty table also gives a row per column.
    return raw.agg(F.array(*entries).alias("columns")).select(F.inline("columns"))


def duplicate_export_rows(raw: DataFrame) -> DataFrame:
    """Records read more than once (same export file and line), with copy counts.

    Rows equal in file and line are copies, so those two keys (plus the
    review id carried along) form the group without shuffling full rows.
    """
    return (raw.groupBy("export_file", "line_no", "review_id")
            .agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2))


def repeated_review_ids(raw: DataFrame, tokens: Iterable[str] = MISSING_TOKENS) -> DataFrame:
    """Review ids found in two or more distinct records, with vote and text spread.

    Texts are told apart by their digests, so none is shuffled.
    """
    fields = ["review_id", "thumbs_up", "review_text"]
    df = null_tokens(raw.select("export_file", "line_no", *fields), fields, tokens)
    df = df.where("review_id is not null").withColumn("text_digest", F.sha2("review_text", 256)).drop("review_text")
    return (df.dropDuplicates(["export_file", "line_no"])
            .groupBy("review_id")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.count_distinct("export_file").alias("files"),
                 F.min(truncated_long(F.col("thumbs_up"))).alias("thumbs_min"),
                 F.max(truncated_long(F.col("thumbs_up"))).alias("thumbs_max"),
                 F.count_distinct("text_digest").alias("text_variants"))
            .where(F.col("records") >= 2))


def export_bank_mismatches(raw: DataFrame, registry: DataFrame,
                           tokens: Iterable[str] = MISSING_TOKENS) -> DataFrame:
    """(bank_code, bank_name) pairs of exported records that the registry lacks."""
    pairs = (null_tokens(raw.select("bank_code", "bank_name"), tokens=tokens)
             .groupBy("bank_code", "bank_name").agg(F.count(F.lit(1)).alias("rows")))
    known_pairs = bounded_broadcast(registry.select("bank_code", "bank_name"))
    known_codes = bounded_broadcast(registry.select("bank_code").distinct()
                                    .withColumn("known", F.lit(True)))
    unmatched = pairs.join(known_pairs, ["bank_code", "bank_name"], "left_anti")
    return (unmatched.join(known_codes, "bank_code", "left")
            .select("bank_code", "bank_name", "rows",
                    F.when(F.col("known"), F.lit("name_mismatch"))
                    .otherwise(F.lit("unknown_code")).alias("issue")))
