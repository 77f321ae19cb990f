SELECT *, @usable_vector(embedding) AS live, count(*) OVER (PARTITION BY filing_id, input_pos) AS versions
FROM chunk_vectors
QUALIFY vector_id = max(vector_id) OVER (PARTITION BY filing_id, input_pos)
