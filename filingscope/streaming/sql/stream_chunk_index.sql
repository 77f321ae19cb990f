-- uses: embedded_chunks
SELECT filing_id, chunk_id, words, array_to_string(vector, ',') AS counts FROM embedded_chunks
