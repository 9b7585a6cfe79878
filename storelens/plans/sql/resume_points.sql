-- uses: page_chains
, st AS (SELECT * FROM fetch_runs WHERE status = 'stopped'),
per_run AS (
  SELECT run_id, count(*) AS pages_fetched, bool_and(ok) AS ok,
         max(CASE WHEN is_last THEN next_token END) AS tail_next
  FROM chains GROUP BY run_id
),
lp AS (SELECT run_id, max(fetched_at) AS last_page_at FROM fetch_pages GROUP BY run_id),
ld AS (SELECT run_id, count(*) AS rows_landed FROM (SELECT DISTINCT * FROM review_payloads) GROUP BY run_id)
SELECT st.run_id, st.package_id, st.lang, st.country, coalesce(p.pages_fetched, 0) AS pages_fetched,
  coalesce(ld.rows_landed, 0) AS rows_landed, lp.last_page_at,
  greatest(st.requested_count - coalesce(ld.rows_landed, 0), 0) AS remaining,
  CASE WHEN p.ok THEN p.tail_next END AS resume_token
FROM st LEFT JOIN per_run p USING (run_id) LEFT JOIN lp USING (run_id) LEFT JOIN ld USING (run_id)
