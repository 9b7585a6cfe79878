"""Landed store payloads to the raw review and app_info tables.

The collector's live store calls are replaced by landed JSON payloads; the
rules are the collector's: keep one request locale, keep registered apps,
keep the newest N reviews per app, and flatten payload keys with defaults
that apply only when a key is absent (an explicit null stays null).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from storelens.functions.payload import (
    has_key, integer_value, key_or_default, nonempty_key, number_value, with_parsed,
)
from storelens.functions.text import star_label, text_preview
from storelens.functions.values import review_time
from storelens.operators.joins import bounded_broadcast

DEFAULT_LANG, DEFAULT_COUNTRY = "en", "et"
DEFAULT_COUNT = 400
SOURCE_LABEL = "Google Play"


def in_locale(df: DataFrame, lang: str = DEFAULT_LANG, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Rows of one request locale, matched exactly (a pushed-down filter)."""
    return df.where((F.col("lang") == lang) & (F.col("country") == country))


def registered(df: DataFrame, registry: DataFrame) -> DataFrame:
    """Rows of registered apps, with their bank code and name attached."""
    dim = registry.select("package_id", "bank_code", "bank_name")
    return df.join(bounded_broadcast(dim), "package_id", "inner")


def with_object(df: DataFrame) -> DataFrame:
    """Adds ``obj``, the payload as a map; rows that are not objects are dropped."""
    return with_parsed(df).where(F.col("obj").isNotNull())


def payload_review_time(obj: Column, fetched_at: Column) -> Column:
    """``at`` parsed as a naive time; the fetch time when the key is absent."""
    return F.when(has_key(obj, "at"), review_time(obj["at"])).otherwise(fetched_at)


def latest_copy_per_review(df: DataFrame, id_col: str = "__rid") -> DataFrame:
    """One row per (package_id, review id): the latest fetched, then landed copy.

    Rows whose ``id_col`` is null each stay on their own. The aggregate key
    has high cardinality, so even an app holding a third of all rows spreads
    over every reducer, and partial aggregation drops copies map-side.
    ``df`` must hold only orderable columns (flatten payloads first).
    """
    solo = F.concat_ws("|", F.lit("solo"), F.monotonically_increasing_id().cast("string"))
    keyed = df.withColumn("__key", F.coalesce(F.col(id_col), solo))
    rest = [c for c in df.columns if c not in ("package_id", "fetched_at", "landed_at")]
    newest = F.max(F.struct("fetched_at", "landed_at", *rest)).alias("__row")
    return (keyed.groupBy("package_id", "__key").agg(newest)
            .select("package_id", "__row.*"))


def newest_per_app(df: DataFrame, n: int, time_col: str = "review_time",
                   id_col: str = "review_id") -> DataFrame:
    """The ``n`` newest rows per package, nulls last, ties by review id.

    ``row_number() <= n`` is planned as a WindowGroupLimit, which keeps only
    each partition's top ``n`` rows before the shuffle.
    """
    w = Window.partitionBy("package_id").orderBy(F.col(time_col).desc_nulls_last(),
                                                 F.col(id_col).asc_nulls_first())
    return df.withColumn("__rank", F.row_number().over(w)).where(F.col("__rank") <= n).drop("__rank")


def flatten_review(obj: Column, fetched_at: Column, source: str = SOURCE_LABEL) -> list[Column]:
    """Raw review columns from a payload map, with the collector's defaults."""
    fetched_text = F.date_format(fetched_at, "yyyy-MM-dd HH:mm:ss")
    return [
        key_or_default(obj, "reviewId", "").alias("review_id"),
        key_or_default(obj, "content", "").alias("review_text"),
        number_value(key_or_default(obj, "score", "0")).alias("rating"),
        F.when(has_key(obj, "at"), obj["at"]).otherwise(fetched_text).alias("review_date"),
        key_or_default(obj, "userName", "Anonymous").alias("user_name"),
        integer_value(key_or_default(obj, "thumbsUpCount", "0")).alias("thumbs_up"),
        obj["replyContent"].alias("reply_content"),
        F.col("bank_code"), F.col("bank_name"),
        key_or_default(obj, "reviewCreatedVersion", "N/A").alias("app_id"),
        F.lit(source).alias("source"),
    ]


RAW_REVIEW_ORDER = ["review_id", "review_text", "rating", "review_date", "user_name", "thumbs_up",
                    "reply_content", "bank_code", "bank_name", "app_id", "source"]


def ingest_reviews_timed(payloads: DataFrame, registry: DataFrame, lang: str = DEFAULT_LANG,
                         country: str = DEFAULT_COUNTRY, n: int | None = DEFAULT_COUNT,
                         source: str = SOURCE_LABEL) -> DataFrame:
    """Raw reviews plus ``package_id`` and the parsed ``review_time``."""
    rows = with_object(registered(in_locale(payloads, lang, country), registry))
    obj = F.col("obj")
    flat = rows.select(
        "package_id", "fetched_at", "landed_at",
        nonempty_key(obj, "reviewId").alias("__rid"),
        payload_review_time(obj, F.col("fetched_at")).alias("review_time"),
        *flatten_review(obj, F.col("fetched_at"), source),
    )
    latest = latest_copy_per_review(flat).drop("__rid", "fetched_at", "landed_at")
    return latest if n is None else newest_per_app(latest, n)


def ingest_reviews(payloads: DataFrame, registry: DataFrame, lang: str = DEFAULT_LANG,
                   country: str = DEFAULT_COUNTRY, n: int | None = DEFAULT_COUNT,
                   source: str = SOURCE_LABEL) -> DataFrame:
    """The raw review table: newest ``n`` (None: all) reviews per registered app in one locale."""
    return ingest_reviews_timed(payloads, registry, lang, country, n, source).select(*RAW_REVIEW_ORDER)


def collected_reviews(payloads: DataFrame, registry: DataFrame, lang: str = DEFAULT_LANG,
                      country: str = DEFAULT_COUNTRY, n: int | None = DEFAULT_COUNT) -> DataFrame:
    """Which reviews :func:`ingest_reviews` takes: app, bank, review id and time.

    Enough for counting them, and no review text leaves the task that read it.
    """
    rows = with_object(registered(in_locale(payloads, lang, country), registry))
    review_id = nonempty_key(F.col("obj"), "reviewId")
    keys = rows.select("package_id", "fetched_at", "landed_at", review_id.alias("review_id"), "bank_code",
                       payload_review_time(F.col("obj"), F.col("fetched_at")).alias("review_time"))
    latest = latest_copy_per_review(keys, "review_id").select("package_id", "bank_code", "review_id", "review_time")
    return latest if n is None else newest_per_app(latest, n)


def ingest_app_info(payloads: DataFrame, registry: DataFrame, lang: str = DEFAULT_LANG,
                    country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Latest metadata snapshot per registered app, with defaults and bank."""
    rows = with_object(registered(in_locale(payloads, lang, country), registry))
    latest = (rows.groupBy("package_id")
              .agg(F.max(F.struct("fetched_at", "payload", "bank_code", "bank_name")).alias("r"))
              .select("package_id", "r.*")
              .transform(with_parsed))
    obj = F.col("obj")
    return latest.select(
        F.col("package_id").alias("app_id"),
        key_or_default(obj, "title", "N/A").alias("title"),
        number_value(key_or_default(obj, "score", "0")).alias("score"),
        integer_value(key_or_default(obj, "ratings", "0")).alias("ratings"),
        integer_value(key_or_default(obj, "reviews", "0")).alias("reviews"),
        key_or_default(obj, "installs", "N/A").alias("installs"),
        "bank_code", "bank_name",
    )


def collected_per_bank(raw_reviews: DataFrame, registry: DataFrame) -> DataFrame:
    """Ingested reviews per registered bank code, zero when none."""
    counts = raw_reviews.groupBy("bank_code").agg(F.count(F.lit(1)).alias("reviews"))
    return (registry.select("bank_code", "bank_name")
            .join(counts, "bank_code", "left")
            .select("bank_code", "bank_name",
                    F.coalesce(F.col("reviews"), F.lit(0)).cast("long").alias("reviews")))


def banks_without_reviews(raw_reviews: DataFrame, registry: DataFrame) -> DataFrame:
    """Registered banks whose code has no ingested review."""
    seen = raw_reviews.select("bank_code").where(F.col("bank_code").isNotNull()).distinct()
    return registry.select("bank_code", "package_id", "bank_name").join(seen, "bank_code", "left_anti")


def sample_reviews(timed_reviews: DataFrame, n: int = 3) -> DataFrame:
    """The first ``n`` rows per bank by review time (newest first), with labels."""
    w = Window.partitionBy("bank_code").orderBy(F.col("review_time").desc_nulls_last(),
                                               F.col("review_id").asc_nulls_first())
    ranked = timed_reviews.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    return ranked.select(
        "bank_code", F.col("rank").cast("int").alias("rank"), "review_id",
        star_label(F.col("rating")).alias("stars"),
        text_preview(F.col("review_text")).alias("preview"),
        "review_date",
    )


def head_reviews(timed_reviews: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` raw reviews by bank code, newest first, review id."""
    order = [F.col("bank_code").asc_nulls_last(), F.col("review_time").desc_nulls_last(),
             F.col("review_id").asc_nulls_first()]
    top = timed_reviews.orderBy(*order).limit(n)
    w = Window.orderBy(*order)  # over at most n rows
    return top.select(
        F.row_number().over(w).cast("int").alias("position"),
        "review_id", "bank_code", "rating", "review_date", "review_text",
    )
