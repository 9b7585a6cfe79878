-- defines: chain position of fetched pages by walking continuation tokens
WITH RECURSIVE pg AS (SELECT DISTINCT page_token, run_id, next_token FROM fetch_pages),
indeg AS (
  SELECT p.run_id, p.page_token, count(q.page_token) AS indeg
  FROM pg p LEFT JOIN pg q ON q.run_id = p.run_id AND q.next_token = p.page_token
  GROUP BY ALL
),
walk(run_id, page_token, next_token, position) AS (
  SELECT p.run_id, p.page_token, p.next_token, 1 FROM pg p
  JOIN indeg i USING (run_id, page_token) WHERE i.indeg = 0
  UNION ALL
  SELECT q.run_id, q.page_token, q.next_token, w.position + 1
  FROM walk w JOIN pg q ON q.run_id = w.run_id AND q.page_token = w.next_token
  WHERE w.position < 100000
),
run_ok AS (
  SELECT r.run_id,
    (SELECT count(*) FROM indeg i WHERE i.run_id = r.run_id AND i.indeg = 0) = 1
    AND (SELECT count(*) FROM indeg i WHERE i.run_id = r.run_id AND i.indeg > 1) = 0
    AND (SELECT count(DISTINCT page_token) FROM walk w WHERE w.run_id = r.run_id)
        = (SELECT count(*) FROM pg p WHERE p.run_id = r.run_id) AS ok
  FROM (SELECT DISTINCT run_id FROM pg) r
),
chains AS (
  SELECT p.page_token, p.run_id, p.next_token, o.ok,
    CASE WHEN o.ok THEN CAST(w.position AS INTEGER) END AS position,
    CASE WHEN o.ok THEN NOT EXISTS (SELECT 1 FROM pg q WHERE q.run_id = p.run_id AND q.page_token = p.next_token) END AS is_last
  FROM pg p JOIN run_ok o USING (run_id) LEFT JOIN walk w USING (run_id, page_token)
)
