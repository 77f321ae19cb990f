-- uses: offline_results
SELECT company, year, count(*) AS total, count(*) FILTER (match) AS matched,
       if(requested_at < TIMESTAMP '2024-03-15', 1, 3) AS finished_in
FROM offline_results JOIN candidate_filings USING (company, year, filing_id) GROUP BY ALL
