-- uses: offline_results, stating_chunks
WITH reach AS (
    SELECT filing_id, variable, form, min(rank) AS best
    FROM stating_chunks JOIN ranked_pools USING (filing_id, input_pos) GROUP BY ALL
)
SELECT company, year, variable, ground_truth,
       CASE WHEN r.form IS NULL THEN 'blank_label'
            WHEN variable IS NULL OR variable NOT IN (SELECT variable FROM variable_catalog) THEN 'unknown_variable'
            WHEN filing_id NOT IN (SELECT filing_id FROM chunk_filings) THEN 'no_chunks'
            WHEN s.form IS NULL THEN 'not_stated' WHEN best IS NULL THEN 'filtered_out'
            WHEN best > 3 THEN 'ranked_out' ELSE 'not_extracted' END AS cause
FROM offline_results r
LEFT JOIN (SELECT DISTINCT filing_id, form FROM stating_chunks) s USING (filing_id, form)
LEFT JOIN reach USING (filing_id, variable, form)
WHERE NOT match
