-- uses: recorded_ranks
SELECT filing_id, variable, stored_rank AS rank, chunk_id, vector_id, stored_score AS score
FROM recorded_ranks WHERE stored_rank <= 15
