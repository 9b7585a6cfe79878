-- uses: cleaned_exports
SELECT * FROM processed
