-- uses: ranked_pools
SELECT filing_id, variable, rank, chunk_id, score FROM ranked_pools WHERE known AND rank <= 3
