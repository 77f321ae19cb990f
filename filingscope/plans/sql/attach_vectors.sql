-- uses: numbered_chunks, current_vectors
SELECT filing_id, input_pos, chunk_id, vector_id, coalesce(versions, 0) AS versions,
       CASE WHEN chunk_id IS NULL THEN 'surplus' WHEN vector_id IS NULL THEN 'missing'
            WHEN live THEN 'ok' ELSE 'broken' END AS status,
       CASE WHEN live THEN @vector_norm(embedding) END AS norm
FROM numbered_chunks FULL JOIN current_vectors USING (filing_id, input_pos)
