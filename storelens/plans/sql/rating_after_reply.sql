-- uses: payload_objects
, c AS (
  SELECT p.package_id, p.rid AS review_id, p.fetched_at, p.landed_at,
    coalesce(json_extract_string(p.obj_payload, '$.replyContent') <> '', false) AS has_reply,
    TRY_CAST(json_extract_string(p.obj_payload, '$.score') AS DOUBLE) AS score
  FROM po p JOIN app_registry r USING (package_id)
  WHERE p.obj_payload IS NOT NULL AND p.rid IS NOT NULL
),
g AS (
  SELECT package_id, review_id,
    min(fetched_at) FILTER (WHERE has_reply) AS reply_fetch,
    arg_min_null(score, (fetched_at, landed_at)) FILTER (WHERE has_reply) AS score_at_reply,
    max(fetched_at) AS last_fetch,
    arg_max_null(score, (fetched_at, landed_at)) AS score_latest
  FROM c GROUP BY ALL
),
f AS (SELECT * FROM g WHERE reply_fetch IS NOT NULL AND last_fetch > reply_fetch),
a AS (
  SELECT package_id, count(*) AS reviews,
    count(*) FILTER (WHERE score_latest - score_at_reply > 0) AS rating_up,
    count(*) FILTER (WHERE score_latest - score_at_reply < 0) AS rating_down,
    count(*) FILTER (WHERE score_latest - score_at_reply = 0) AS rating_same
  FROM f GROUP BY package_id
)
SELECT r.package_id, r.bank_code, coalesce(a.reviews, 0) AS reviews, coalesce(a.rating_up, 0) AS rating_up,
  coalesce(a.rating_down, 0) AS rating_down, coalesce(a.rating_same, 0) AS rating_same
FROM app_registry r LEFT JOIN a USING (package_id)
