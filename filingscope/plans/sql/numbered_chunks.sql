-- uses: chunk_filings
SELECT *, lower(text) AS lowered,
       (row_number() OVER (PARTITION BY filing_id ORDER BY section_pos, chunk_pos) - 1)::INT AS input_pos
FROM chunk_filings
