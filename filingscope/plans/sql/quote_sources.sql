-- uses: parsed_replies, resolve_filings, numbered_chunks
WITH quotes AS (
    SELECT reply_id, filing_id, lower(@cleaned(quote)) AS passage
    FROM parsed_replies JOIN resolve_filings USING (company, year)
)
SELECT reply_id, q.filing_id, count(input_pos)::INT AS found_in, arg_min(chunk_id, input_pos) AS chunk_id,
       arg_min(strpos(lowered, passage) - 1, input_pos)::INT AS char_offset
FROM quotes q LEFT JOIN numbered_chunks c ON c.filing_id = q.filing_id AND contains(lowered, passage)
WHERE passage <> '' GROUP BY ALL
