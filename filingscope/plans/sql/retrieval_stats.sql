-- uses: filing_variables, ranked_pools
SELECT filing_id, variable, coalesce(any_value(n), 0)::INT AS chunks, count(rank)::INT AS pool_size,
       CASE WHEN count(rank) = 0 THEN 'empty' WHEN bool_and(in_scope AND keyword_hit) THEN 'scope_and_keyword'
            WHEN bool_and(in_scope) THEN 'scope_only' WHEN bool_and(keyword_hit) THEN 'keyword_only'
            ELSE 'all_chunks' END AS pool_kind,
       round_even(max(score) FILTER (rank = 1), 4) AS score_1,
       round_even(max(score) FILTER (rank = 2), 4) AS score_2,
       round_even(max(score) FILTER (rank = 3), 4) AS score_3
FROM filing_variables
LEFT JOIN ranked_pools USING (filing_id, variable)
LEFT JOIN (SELECT filing_id, count(*) AS n FROM chunk_filings GROUP BY ALL) USING (filing_id)
GROUP BY filing_id, variable
