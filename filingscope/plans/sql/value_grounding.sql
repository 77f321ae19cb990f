-- uses: stating_chunks
SELECT company, year, variable, answer AS value, filing_id, count(input_pos) > 0 AS grounded,
       arg_min(chunk_id, input_pos) AS first_chunk_id
FROM latest_replies JOIN reply_values v USING (reply_id) JOIN resolve_filings USING (company, year)
LEFT JOIN stating_chunks USING (filing_id, form)
WHERE v.form IS NOT NULL GROUP BY ALL
