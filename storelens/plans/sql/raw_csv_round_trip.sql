SELECT * FROM review_exports
