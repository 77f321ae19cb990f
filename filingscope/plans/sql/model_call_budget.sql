-- uses: resolve_filings, offline_extractions
WITH lean AS (
    SELECT filing_id, count(DISTINCT input_pos) AS needed, count(DISTINCT variable) AS calls
    FROM ranked_pools SEMI JOIN (FROM resolve_filings JOIN ground_truth USING (company, year))
        USING (filing_id, variable)
    WHERE known GROUP BY ALL
), whole AS (
    SELECT filing_id, count(*) FILTER (hits > 0) AS chat_calls, sum(context_words)::BIGINT AS context_words,
           (SELECT count(*) FROM chunk_filings c WHERE c.filing_id = e.filing_id) AS chunks
    FROM offline_extractions e SEMI JOIN resolve_filings USING (filing_id) GROUP BY filing_id
)
SELECT filing_id, chunks, (chunks + 99) // 100 + chat_calls AS embedding_calls, chat_calls, context_words,
       coalesce(needed, 0) AS needed_chunks, coalesce((needed + 99) // 100 + calls, 0) AS lean_embedding_calls,
       coalesce(calls, 0) AS lean_chat_calls
FROM whole LEFT JOIN lean USING (filing_id)
