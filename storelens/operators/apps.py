"""Per-app reports: collected reviews against the store listing, and the
listing's own history from metadata snapshots."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from storelens.functions.payload import (
    has_key, integer_value, nonempty_key, number_value, parse_object, with_parsed,
)
from storelens.functions.rows import row_digest
from storelens.operators.ingest import DEFAULT_COUNTRY, DEFAULT_LANG, in_locale, registered, with_object


def hours_between(start: Column, end: Column) -> Column:
    """``end - start`` in fractional hours, to the microsecond."""
    return F.timestamp_diff("MICROSECOND", start, end) / F.lit(3_600_000_000.0)


def coverage_vs_store(current: DataFrame, app_info: DataFrame, registry: DataFrame) -> DataFrame:
    """Collected current reviews per registered app against the store's review count."""
    collected = current.groupBy("package_id").agg(F.count(F.lit(1)).alias("collected"))
    store = app_info.select(F.col("app_id").alias("package_id"), F.col("reviews").alias("store_reviews"))
    return (registry.select("package_id", "bank_code")
            .join(collected, "package_id", "left").join(store, "package_id", "left")
            .withColumn("collected", F.coalesce("collected", F.lit(0)).cast("long"))
            .select("package_id", "bank_code", "collected", "store_reviews",
                    F.when(F.col("store_reviews") != 0,
                           F.col("collected") / F.col("store_reviews")).alias("coverage")))


def rating_vs_store_score(current: DataFrame, app_info: DataFrame, registry: DataFrame) -> DataFrame:
    """Mean collected rating (1 to 5) per registered app against the store score."""
    valid = current.where(F.col("rating").between(1, 5))
    used = valid.groupBy("package_id").agg(F.count(F.lit(1)).alias("reviews_used"),
                                           F.avg("rating").alias("collected_avg"))
    store = app_info.select(F.col("app_id").alias("package_id"), F.col("score").alias("store_score"))
    return (registry.select("package_id", "bank_code")
            .join(used, "package_id", "left").join(store, "package_id", "left")
            .select("package_id", "bank_code",
                    F.coalesce("reviews_used", F.lit(0)).cast("long").alias("reviews_used"),
                    "collected_avg", "store_score",
                    (F.col("collected_avg") - F.col("store_score")).alias("difference")))


def reviews_by_hour(current: DataFrame) -> DataFrame:
    """Reviews and mean rating per app and hour of the written review time."""
    timed = current.where(F.col("review_at").isNotNull())
    return (timed.groupBy("package_id", F.hour("review_at").cast("int").alias("hour"))
            .agg(F.count(F.lit(1)).alias("reviews"), F.avg("rating").alias("avg_rating")))


def rating_by_app_version(current: DataFrame) -> DataFrame:
    """Reviews, mean rating and review time span per app and app version."""
    return current.groupBy("package_id", "app_version").agg(
        F.count(F.lit(1)).alias("reviews"), F.avg("rating").alias("avg_rating"),
        F.min("review_at").alias("first_review_at"), F.max("review_at").alias("last_review_at"))


def reply_rate_by_bank(current: DataFrame) -> DataFrame:
    """How often and how fast each app's developer replies.

    The exact median's buffer holds one count per distinct delay.
    """
    replied = F.col("reply_content").isNotNull() & (F.col("reply_content") != "")
    delay = F.when(replied, hours_between(F.col("review_at"), F.col("replied_at")))
    # Count per (app, delay) first, spreading a hot app over reducers; the
    # exact median is then weighted by those counts.
    per_delay = (current.where(F.col("bank_code").isNotNull())
                 .groupBy("package_id", "bank_code", delay.alias("delay"))
                 .agg(F.count(F.lit(1)).alias("n"), F.count_if(replied).alias("r")))
    return (per_delay.groupBy("package_id", "bank_code")
            .agg(F.sum("n").alias("reviews"), F.sum("r").alias("replied"),
                 F.percentile(F.col("delay"), 0.5, F.col("n")).alias("median_reply_hours"))
            .select("package_id", "bank_code", "reviews", "replied",
                    (F.col("replied") / F.col("reviews")).alias("reply_share"),
                    F.col("median_reply_hours").cast("double").alias("median_reply_hours")))


def top_helpful_reviews(current: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` reviews with most helpful votes per app (WindowGroupLimit top-k)."""
    w = Window.partitionBy("package_id").orderBy(F.col("thumbs_up").desc(), F.col("review_id").asc())
    return (current.where(F.col("thumbs_up").isNotNull())
            .withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
            .select("package_id", F.col("rank").cast("int").alias("rank"),
                    "review_id", "thumbs_up", "rating"))


def latest_snapshot(app_payloads: DataFrame, lang: str = DEFAULT_LANG,
                    country: str = DEFAULT_COUNTRY) -> DataFrame:
    """The newest JSON-object metadata snapshot per app in one locale."""
    rows = with_parsed(in_locale(app_payloads, lang, country)).where(F.col("obj").isNotNull())
    return (rows.groupBy("package_id")
            .agg(F.max(F.struct("fetched_at", "payload")).alias("r"))
            .select("package_id", "r.fetched_at", "r.payload"))


def store_histogram_vs_collected(current: DataFrame, app_payloads: DataFrame,
                                 registry: DataFrame) -> DataFrame:
    """Store star histogram against collected star counts, per registered app."""
    snap = latest_snapshot(app_payloads)
    obj = parse_object(F.col("payload"))
    hist = F.from_json(obj["histogram"], "array<bigint>")
    five = F.when((F.size(hist) == 5) & F.forall(hist, lambda x: x.isNotNull()), hist)
    store = snap.select("package_id", five.alias("hist"))
    stars = F.explode(F.sequence(F.lit(1), F.lit(5))).alias("stars")
    grid = registry.select("package_id").join(store, "package_id", "left").select("package_id", "hist", stars)
    total = F.aggregate(F.col("hist"), F.lit(0).cast("long"), lambda a, x: a + x)
    collected = (current.where(F.col("rating").isin(1.0, 2.0, 3.0, 4.0, 5.0))
                 .groupBy("package_id", F.col("rating").cast("int").alias("stars"))
                 .agg(F.count(F.lit(1)).alias("collected_count")))
    joined = grid.join(collected, ["package_id", "stars"], "left")
    app_total = F.sum("collected_count").over(Window.partitionBy("package_id"))
    return joined.select(
        "package_id", F.col("stars").cast("int").alias("stars"),
        F.col("hist")[F.col("stars") - 1].alias("store_count"),
        F.when(total != 0, F.col("hist")[F.col("stars") - 1] / total).alias("store_share"),
        F.coalesce("collected_count", F.lit(0)).cast("long").alias("collected_count"),
        (F.coalesce("collected_count", F.lit(0)) / app_total).alias("collected_share"),
    )


def app_score_history(app_payloads: DataFrame, lang: str = DEFAULT_LANG,
                      country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Per app and fetch day: snapshot count and the day's last score and counts."""
    rows = with_object(in_locale(app_payloads, lang, country))
    obj = F.col("obj")
    flat = rows.select(
        "package_id", F.to_date("fetched_at").alias("fetch_day"), "fetched_at",
        number_value(obj["score"]).alias("score"),
        integer_value(obj["ratings"]).alias("ratings"),
        integer_value(obj["reviews"]).alias("reviews"),
    )
    return (flat.groupBy("package_id", "fetch_day")
            .agg(F.count(F.lit(1)).alias("snapshots"),
                 F.max(F.struct("fetched_at", "score", "ratings", "reviews")).alias("r"))
            .select("package_id", "fetch_day", "snapshots", "r.score", "r.ratings", "r.reviews"))


def app_score_changes(history: DataFrame) -> DataFrame:
    """Change of score and counts from each app's previous snapshot day."""
    w = Window.partitionBy("package_id").orderBy("fetch_day")
    def prev(c: str) -> Column:
        return F.lag(c).over(w)

    return (history.select(
        "package_id", "fetch_day", prev("fetch_day").alias("prev_day"),
        (F.col("score") - prev("score")).alias("score_change"),
        (F.col("ratings") - prev("ratings")).alias("ratings_change"),
        (F.col("reviews") - prev("reviews")).alias("reviews_change"))
        .where(F.col("prev_day").isNotNull()))


# An install label: digits in comma-separated groups of three, then '+'.
INSTALLS_PATTERN = r"^[0-9]{1,3}(,[0-9]{3})*\+\z|^[0-9]+\+\z"
# The key holds a JSON string, not a number.
INSTALLS_TEXT = r'"installs"\s*:\s*"'


def installs_lower_bound(app_payloads: DataFrame) -> DataFrame:
    """Each distinct install label, its snapshot count and its numeric lower bound."""
    rows = with_object(app_payloads)
    label = F.col("obj")["installs"]
    counted = (rows.where(label.isNotNull() & F.col("payload").rlike(INSTALLS_TEXT)).groupBy(label.alias("installs"))
               .agg(F.count(F.lit(1)).alias("snapshots")))
    digits = F.regexp_replace(F.col("installs"), "[,+]", "")
    return counted.select("installs", "snapshots",
                          F.when(F.col("installs").rlike(INSTALLS_PATTERN),
                                 digits.try_cast("long")).alias("lower_bound"))


def app_metadata_versions(app_payloads: DataFrame, lang: str = DEFAULT_LANG,
                          country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Validity intervals of each app's (title, installs, version) listing.

    Gaps-and-islands: a new version starts where the listing differs from
    the previous snapshot (null-safe), a running sum numbers the versions,
    and each version is aggregated to its first fetch and snapshot count.
    The windows are per app over its distinct snapshots, whose count grows
    with fetch frequency, not with reviews.
    """
    local = in_locale(app_payloads, lang, country)
    obj = F.col("obj")
    # Copies are dropped on a digest of the whole landed row, after the few
    # listing fields are extracted, so payload text is never shuffled.
    snaps = (with_object(local)
             .select("package_id", "fetched_at", obj["title"].alias("title"),
                     obj["installs"].alias("installs"), obj["version"].alias("app_version"),
                     row_digest(local).alias("__digest"))
             .dropDuplicates(["__digest"]).drop("__digest"))
    w = Window.partitionBy("package_id").orderBy("fetched_at", "title", "installs", "app_version")
    listing = F.struct("title", "installs", "app_version")
    changed = ~F.lag(listing).over(w).eqNullSafe(listing)
    marked = snaps.withColumn("__new", F.coalesce(changed, F.lit(True)).cast("int"))
    numbered = marked.withColumn("__ver", F.sum("__new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    versions = numbered.groupBy("package_id", "__ver", "title", "installs", "app_version").agg(
        F.min("fetched_at").alias("valid_from"), F.count(F.lit(1)).alias("snapshots"))
    vw = Window.partitionBy("package_id").orderBy("__ver")
    return versions.select("package_id", "valid_from",
                           F.lead("valid_from").over(vw).alias("valid_to"),
                           "title", "installs", "app_version", "snapshots")


def reply_templates(current: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most frequent developer reply texts per app and their share of replies.

    Canned replies show up as a few texts covering most replies. Ties are
    broken by reply text.
    """
    replied = current.where(F.col("reply_content").isNotNull() & (F.col("reply_content") != ""))
    counts = replied.groupBy("package_id", "reply_content").agg(F.count(F.lit(1)).alias("replies"))
    # Totals are summed apart, so each task passes on only its top texts of an app.
    totals = counts.groupBy("package_id").agg(F.sum("replies").alias("total"))
    ranked = Window.partitionBy("package_id").orderBy(F.col("replies").desc(), F.col("reply_content").asc())
    return (counts.withColumn("rank", F.row_number().over(ranked).cast("int"))
            .where(F.col("rank") <= k).join(totals, "package_id")
            .select("package_id", "rank", "reply_content", "replies", (F.col("replies") / F.col("total")).alias("share")))


# The key holds a non-empty JSON string.
VERSION_TEXT = r'"version"\s*:\s*"[^"]'


def release_impact(reviews: DataFrame, app_payloads: DataFrame, registry: DataFrame, lang: str = DEFAULT_LANG,
                   country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Reviews and mean rating while each release was an app's current one.

    A release is a stretch of snapshots with the same version, from its first
    snapshot until the next release. ``reviews`` needs package_id, review_at
    and rating. Each review looks its release up in the short list of its
    app's release times, so it is never paired with all of them.
    """
    snapshots = with_object(in_locale(app_payloads, lang, country).where(F.col("payload").rlike(VERSION_TEXT))
                            .join(registry.select("package_id"), "package_id", "left_semi"))
    by_time = Window.partitionBy("package_id").orderBy("released_at")
    version = F.col("obj")["version"].alias("app_version")
    releases = (snapshots.select("package_id", F.col("fetched_at").alias("released_at"), version)
                .withColumn("before", F.lag("app_version").over(by_time))
                .where("before is null or before != app_version").drop("before"))
    times = releases.groupBy("package_id").agg(F.array_sort(F.collect_list("released_at")).alias("times"))
    begun = F.filter("times", lambda t: t <= F.col("review_at"))
    rated = (reviews.where("review_at is not null").join(times, "package_id")
             .select("package_id", F.try_element_at(begun, F.lit(-1)).alias("released_at"), "rating")
             .groupBy("package_id", "released_at")
             .agg(F.count("*").alias("reviews"), F.avg("rating").alias("avg_rating")))
    change = F.col("avg_rating") - F.lag("avg_rating").over(by_time)
    return releases.join(rated, ["package_id", "released_at"], "left").select(
        "package_id", "released_at", "app_version", F.coalesce("reviews", F.lit(0)).cast("long").alias("reviews"),
        "avg_rating", change.alias("rating_change"))


def version_adoption(current: DataFrame) -> DataFrame:
    """Share of each app's reviews per month written on each app version.

    Month is the first day of the review's month; reviews without a
    review time are left out, a null version is its own group.
    """
    timed = current.where(F.col("review_at").isNotNull())
    month = F.trunc(F.col("review_at").cast("date"), "month")
    counts = timed.groupBy("package_id", month.alias("month"), "app_version").agg(
        F.count(F.lit(1)).alias("reviews"))
    per_month = Window.partitionBy("package_id", "month")
    return counts.withColumn("share", F.col("reviews") / F.sum("reviews").over(per_month))


def rating_after_reply(payloads: DataFrame, registry: DataFrame) -> DataFrame:
    """Per registered app: how ratings moved after the developer replied.

    A review counts when some copy carries a reply and a later-fetched copy
    exists; its rating at the first copy with a reply is compared with the
    rating in its latest copy.
    """
    rows = with_parsed(registered(payloads, registry)).where(F.col("obj").isNotNull())
    obj = F.col("obj")
    copies = rows.select(
        "package_id", nonempty_key(obj, "reviewId").alias("review_id"), "fetched_at", "landed_at",
        (has_key(obj, "replyContent") & obj["replyContent"].isNotNull()
         & (obj["replyContent"] != "")).alias("has_reply"),
        number_value(obj["score"]).alias("score"),
    ).where(F.col("review_id").isNotNull())
    per_review = copies.groupBy("package_id", "review_id").agg(
        F.min(F.when(F.col("has_reply"), F.struct("fetched_at", "landed_at", "score"))).alias("at_reply"),
        F.max(F.struct("fetched_at", "landed_at", "score")).alias("latest"))
    followed = per_review.where(F.col("at_reply").isNotNull()
                                & (F.col("latest.fetched_at") > F.col("at_reply.fetched_at")))
    change = F.col("latest.score") - F.col("at_reply.score")
    per_app = followed.groupBy("package_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count_if(change > 0).alias("rating_up"),
        F.count_if(change < 0).alias("rating_down"),
        F.count_if(change == 0).alias("rating_same"))
    zero = F.lit(0).cast("long")
    return (registry.select("package_id", "bank_code").join(per_app, "package_id", "left")
            .select("package_id", "bank_code",
                    *[F.coalesce(c, zero).alias(c) for c in ("reviews", "rating_up", "rating_down", "rating_same")]))


def reply_survival(current: DataFrame) -> DataFrame:
    """How long reviews wait for a reply, counting those still unanswered (Kaplan-Meier).

    ``current`` has package_id, review_at, reply_content, replied_at and
    last_fetched_at. An unanswered review waited until it was last fetched and
    may be answered yet. Answered reviews without a reply time, and reviews
    that changed after their reply, are left out. One row per app and whole
    number of hours after which someone was answered.

    Waits are counted per app and hour first, so the windows see one row per
    hour however many reviews an app has.
    """
    answered = F.coalesce(F.col("reply_content") != "", F.lit(False))
    until = F.when(answered, F.col("replied_at")).otherwise(F.col("last_fetched_at"))
    waits = (current.select("package_id", "review_at", answered.alias("answered"), until.alias("until"))
             .withColumn("wait", F.expr("timestampdiff(MICROSECOND, review_at, until)")))
    hours = (waits.where("wait >= 0").groupBy("package_id", F.floor(F.col("wait") / 3_600_000_000).alias("hours"))
             .agg(F.count("*").alias("reviews"), F.count_if("answered").alias("replied")))
    by_hours = Window.partitionBy("package_id").orderBy("hours")
    later = by_hours.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    return (hours.withColumn("at_risk", F.sum("reviews").over(later)).where("replied > 0")
            .select("package_id", "hours", "at_risk", "replied",
                    F.product(1 - F.col("replied") / F.col("at_risk")).over(
                        by_hours.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("unanswered_share")))
