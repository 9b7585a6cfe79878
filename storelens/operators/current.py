"""Current-state reviews: one row per review holding its newest fetched copy.

The store returns the same review in many runs with newer vote counts, a
reply added later or edited text. The current table keeps, per
(package_id, review_id), the copy with the latest fetched_at (then
landed_at), the first and last fetch times and the set of runs that saw it.
The merge is associative, commutative and idempotent, so batches can be
merged in any order, and a batch merged twice changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from storelens import schemas
from storelens.functions.payload import integer_value, nonempty_key, number_value
from storelens.functions.values import review_time
from storelens.operators.ingest import DEFAULT_COUNTRY, DEFAULT_LANG, in_locale, registered, with_object
from storelens.sources.batches import add_batch, read_batches

VALUE_COLUMNS = ["user_name", "review_text", "rating", "review_at", "thumbs_up",
                 "reply_content", "replied_at", "app_version"]

# Stored layout: the public columns plus what later merges need.
STATE_SCHEMA = T.StructType(
    [f for f in schemas.CURRENT_REVIEWS.fields if f.name != "fetch_count"]
    + [T.StructField("latest_landed_at", T.TimestampNTZType(), True),
       T.StructField("run_ids", T.ArrayType(T.LongType(), True), True)]
)


def review_copies(payloads: DataFrame, registry: DataFrame, lang: str = DEFAULT_LANG,
                  country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Flattened review copies of registered apps in one locale.

    Only JSON-object payloads with a non-empty reviewId; absent and null
    keys both give null.
    """
    rows = with_object(registered(in_locale(payloads, lang, country), registry))
    obj = F.col("obj")
    return rows.select(
        "package_id", nonempty_key(obj, "reviewId").alias("review_id"),
        "bank_code", "bank_name", "run_id", "fetched_at", "landed_at",
        obj["userName"].alias("user_name"),
        obj["content"].alias("review_text"),
        number_value(obj["score"]).alias("rating"),
        review_time(obj["at"]).alias("review_at"),
        integer_value(obj["thumbsUpCount"]).alias("thumbs_up"),
        obj["replyContent"].alias("reply_content"),
        review_time(obj["repliedAt"]).alias("replied_at"),
        obj["reviewCreatedVersion"].alias("app_version"),
    ).where(F.col("review_id").isNotNull())


def copies_to_state(copies: DataFrame) -> DataFrame:
    """Per-copy rows in the stored layout (each copy a state of its own)."""
    return copies.select(
        "package_id", "review_id", "bank_code", "bank_name", *VALUE_COLUMNS,
        F.col("fetched_at").alias("first_fetched_at"),
        F.col("fetched_at").alias("last_fetched_at"),
        F.col("landed_at").alias("latest_landed_at"),
        F.array(F.col("run_id")).alias("run_ids"),
    )


def merge_states(states: DataFrame) -> DataFrame:
    """Combine any number of states per review into one.

    The newest version is the max of (last_fetched_at, latest_landed_at, a
    hash of the values, the values), a total order, so the winner never depends on arrival order.
    Run-id sets are small (one entry per fetch of a review).
    """
    newest = F.max(F.struct("last_fetched_at", "latest_landed_at", F.xxhash64(*VALUE_COLUMNS).alias("tie"),
                            "bank_code", "bank_name", *VALUE_COLUMNS)).alias("v")
    merged = states.groupBy("package_id", "review_id").agg(
        newest,
        F.min("first_fetched_at").alias("first_fetched_at"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("run_ids")))).alias("run_ids"),
    )
    return merged.select(
        "package_id", "review_id", "v.bank_code", "v.bank_name",
        *[F.col(f"v.{c}").alias(c) for c in VALUE_COLUMNS],
        "first_fetched_at", F.col("v.last_fetched_at").alias("last_fetched_at"),
        F.col("v.latest_landed_at").alias("latest_landed_at"), "run_ids",
    )


def state_to_current(state: DataFrame) -> DataFrame:
    """The public current-review columns of a stored state."""
    fetch_count = F.size("run_ids").cast("long").alias("fetch_count")
    return state.select(*[fetch_count if c == "fetch_count" else F.col(c) for c in schemas.CURRENT_COLUMNS])


def current_reviews(payloads: DataFrame, registry: DataFrame, lang: str = DEFAULT_LANG,
                    country: str = DEFAULT_COUNTRY) -> DataFrame:
    """The current-review table computed from all landed payloads at once."""
    return state_to_current(merge_states(copies_to_state(review_copies(payloads, registry, lang, country))))


def newest_values(payloads: DataFrame, registry: DataFrame, columns: list[str], lang: str = DEFAULT_LANG,
                  country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Only ``columns`` of the current-review table, with package_id and review_id.

    ``columns`` are values of a review or ``last_fetched_at``.

    The other values, review texts above all, are not shuffled; a hash of
    them breaks ties just as in :func:`merge_states`.
    """
    copies = review_copies(payloads, registry, lang, country)
    newest = F.max(F.struct("fetched_at", "landed_at", F.xxhash64(*VALUE_COLUMNS).alias("tie"),
                            *[c for c in columns if c != "last_fetched_at"]))
    return (copies.groupBy("package_id", "review_id").agg(newest.alias("v"))
            .select("package_id", "review_id",
                    *[F.col("v.fetched_at" if c == "last_fetched_at" else f"v.{c}").alias(c) for c in columns]))


def upsert_into(spark: SparkSession, updates: DataFrame, table_path: str, batch: int | None = None) -> None:
    """Merge review copies into the stored current table.

    ``updates`` are copies as produced by :func:`review_copies`. A copy with a
    newer fetched_at replaces the stored row, an older one never does, and
    repeating an upsert of the same copies changes nothing. Only the updates
    are written; :func:`read_current` combines them with all others.
    """
    add_batch(merge_states(copies_to_state(updates)), table_path, batch)


def read_current(spark: SparkSession, table_path: str) -> DataFrame:
    """Public columns of the stored current table."""
    return state_to_current(merge_states(read_batches(spark, table_path, STATE_SCHEMA)))
