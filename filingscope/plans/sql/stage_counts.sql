-- uses: offline_results
SELECT company, year, candidates AS filing_rows,
       (SELECT count(DISTINCT section) FROM chunk_filings c WHERE c.filing_id = r.filing_id) AS sections,
       (SELECT count(*) FROM chunk_filings c WHERE c.filing_id = r.filing_id) AS chunks,
       (SELECT coalesce(sum(hits), 0) FROM offline_extractions e WHERE e.filing_id = r.filing_id)::BIGINT AS hits,
       (SELECT coalesce(sum(len(answers)), 0) FROM offline_extractions e WHERE e.filing_id = r.filing_id)::BIGINT
           AS extracted,
       (SELECT count(*) FROM ground_truth g WHERE g.company = r.company AND g.year = r.year) AS labels,
       (SELECT count(*) FROM offline_results o WHERE o.company = r.company AND o.year = r.year AND match) AS matched
FROM resolve_filings r
