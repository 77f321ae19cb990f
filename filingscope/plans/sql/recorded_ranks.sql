-- uses: ranked_pools, live_vectors, recorded_queries
SELECT filing_id, variable, input_pos, chunk_id, vector_id, @cosine(embedding, query_embedding) AS stored_score,
       row_number() OVER (
           PARTITION BY filing_id, variable ORDER BY round(stored_score, 9) DESC, input_pos DESC
       )::INT AS stored_rank
FROM ranked_pools JOIN live_vectors USING (filing_id, input_pos) JOIN recorded_queries USING (variable)
