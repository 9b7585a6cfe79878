-- uses: cleaned_exports
SELECT review_id, review_text, rating, review_date, review_year, review_month, bank_code, bank_name,
       user_name, thumbs_up, text_length, source
FROM processed
