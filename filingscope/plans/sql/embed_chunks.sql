-- uses: embedded_chunks
SELECT filing_id, chunk_id, list_sum(vector)::INT AS tokens, array_to_string(vector, ',') AS counts,
       @vector_norm(vector) AS norm
FROM embedded_chunks
