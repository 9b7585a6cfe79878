-- uses: current_reviews
-- and: app_info_cte
, c AS (SELECT package_id, count(*) AS n, avg(rating) AS m FROM current
        WHERE rating BETWEEN 1 AND 5 GROUP BY package_id)
SELECT r.package_id, r.bank_code, coalesce(c.n, 0) AS reviews_used, c.m AS collected_avg,
       a.score AS store_score, c.m - a.score AS difference
FROM app_registry r LEFT JOIN c USING (package_id) LEFT JOIN app_info a ON a.app_id = r.package_id
