-- uses: recorded_ranks
WITH both_ranks AS (
    SELECT filing_id, variable, input_pos, chunk_id, rank AS offline_rank, stored_rank,
           1 / (60 + rank) + coalesce(1 / (60 + stored_rank), 0) AS fused
    FROM ranked_pools LEFT JOIN recorded_ranks USING (filing_id, variable, input_pos, chunk_id) WHERE known
)
SELECT filing_id, variable,
       row_number() OVER (PARTITION BY filing_id, variable ORDER BY round(fused, 12) DESC, input_pos DESC)::INT AS rank,
       chunk_id, offline_rank, stored_rank, fused
FROM both_ranks QUALIFY rank <= 3
