-- uses: ingested_reviews
SELECT review_id, review_text, rating, review_date, user_name, thumbs_up, reply_content,
       bank_code, bank_name, app_id, source
FROM ingested
