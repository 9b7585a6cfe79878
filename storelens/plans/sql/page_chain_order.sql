-- uses: page_chains
SELECT page_token, run_id, position, is_last FROM chains
