-- uses: current_reviews
, w AS (
  SELECT package_id, coalesce(reply_content, '') <> '' AS answered,
         epoch_us(CASE WHEN coalesce(reply_content, '') <> '' THEN replied_at ELSE last_fetched_at END)
           - epoch_us(review_at) AS wait
  FROM current
),
h AS (SELECT package_id, answered, wait // 3600000000 AS hours FROM w WHERE wait >= 0),
s AS (SELECT package_id, hours, count(*) AS replied FROM h WHERE answered GROUP BY ALL),
r AS (SELECT s.*, (SELECT count(*) FROM h WHERE h.package_id = s.package_id AND h.hours >= s.hours) AS at_risk FROM s)
SELECT package_id, hours, at_risk, replied,
       product(1 - replied / at_risk) OVER (PARTITION BY package_id ORDER BY hours) AS unanswered_share
FROM r
