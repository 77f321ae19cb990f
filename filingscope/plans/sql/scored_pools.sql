-- uses: ranked_pools
SELECT filing_id, variable, chunk_id, in_scope, keyword_hit, score FROM ranked_pools WHERE known
