-- uses: numbered_chunks
SELECT *, @hashed_vector(text) AS vector FROM numbered_chunks
