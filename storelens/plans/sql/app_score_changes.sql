-- uses: app_score_history_cte
SELECT package_id, fetch_day, prev_day, score_change, ratings_change, reviews_change FROM (
  SELECT package_id, fetch_day,
    lag(fetch_day) OVER w AS prev_day,
    score - lag(score) OVER w AS score_change,
    ratings - lag(ratings) OVER w AS ratings_change,
    reviews - lag(reviews) OVER w AS reviews_change
  FROM history WINDOW w AS (PARTITION BY package_id ORDER BY fetch_day)
) WHERE prev_day IS NOT NULL
