-- uses: ranked_pools
SELECT question_id, rank, chunk_id, score
FROM variable_questions JOIN ranked_pools USING (filing_id, variable) WHERE rank <= coalesce(top_k, 3)
