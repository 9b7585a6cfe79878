-- uses: current_reviews
SELECT package_id, CAST(hour(review_at) AS INTEGER) AS hour, count(*) AS reviews, avg(rating) AS avg_rating
FROM current WHERE review_at IS NOT NULL GROUP BY ALL
