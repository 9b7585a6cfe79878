"""Declared schemas of every table the jobs read or write.

Tables are never schema-inferred: inference would turn an app version such
as ``4.10`` into the number 4.1 and bind CSV columns by position.
"""

from pyspark.sql import types as T

S, L, I, D = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType()
TS, DT = T.TimestampNTZType(), T.DateType()


def struct(*fields: tuple) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


REVIEW_PAYLOADS = struct(
    ("run_id", L), ("page_token", S), ("package_id", S), ("lang", S), ("country", S),
    ("fetched_at", TS), ("landed_at", TS), ("payload", S),
)

APP_PAYLOADS = struct(
    ("package_id", S), ("lang", S), ("country", S), ("fetched_at", TS), ("payload", S),
)

FETCH_RUNS = struct(
    ("run_id", L), ("package_id", S), ("lang", S), ("country", S), ("sort_order", S),
    ("requested_count", I), ("started_at", TS), ("ended_at", TS), ("attempts", I),
    ("status", S), ("error_text", S),
)

FETCH_PAGES = struct(
    ("page_token", S), ("run_id", L), ("next_token", S), ("fetched_at", TS), ("attempt", I),
)

APP_REGISTRY = struct(("bank_code", S), ("package_id", S), ("bank_name", S))

# Raw review records as a collector writes them; every field is text.
RAW_REVIEW_COLUMNS = [
    "review_id", "review_text", "rating", "review_date", "user_name", "thumbs_up",
    "reply_content", "bank_code", "bank_name", "app_id", "source",
]

REVIEW_EXPORTS = struct(*[(c, S) for c in RAW_REVIEW_COLUMNS], ("export_file", S), ("line_no", L))

# The raw review table produced by ingestion (typed as the collector emits it).
RAW_REVIEWS = struct(
    ("review_id", S), ("review_text", S), ("rating", D), ("review_date", S), ("user_name", S),
    ("thumbs_up", L), ("reply_content", S), ("bank_code", S), ("bank_name", S), ("app_id", S),
    ("source", S),
)

PROCESSED_REVIEWS = struct(
    ("review_id", S), ("review_text", S), ("rating", D), ("review_date", DT),
    ("review_year", I), ("review_month", I), ("bank_code", S), ("bank_name", S),
    ("user_name", S), ("thumbs_up", L), ("text_length", I), ("source", S),
)
PROCESSED_COLUMNS = [f.name for f in PROCESSED_REVIEWS.fields]

APP_INFO = struct(
    ("app_id", S), ("title", S), ("score", D), ("ratings", L), ("reviews", L),
    ("installs", S), ("bank_code", S), ("bank_name", S),
)

CURRENT_REVIEWS = struct(
    ("package_id", S), ("review_id", S), ("bank_code", S), ("bank_name", S), ("user_name", S),
    ("review_text", S), ("rating", D), ("review_at", TS), ("thumbs_up", L),
    ("reply_content", S), ("replied_at", TS), ("app_version", S),
    ("first_fetched_at", TS), ("last_fetched_at", TS), ("fetch_count", L),
)
CURRENT_COLUMNS = [f.name for f in CURRENT_REVIEWS.fields]

TABLE_SCHEMAS = {
    "review_payloads": REVIEW_PAYLOADS,
    "app_payloads": APP_PAYLOADS,
    "fetch_runs": FETCH_RUNS,
    "fetch_pages": FETCH_PAGES,
    "app_registry": APP_REGISTRY,
    "review_exports": REVIEW_EXPORTS,
}
