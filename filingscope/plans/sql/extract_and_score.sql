-- uses: offline_results
SELECT * EXCLUDE (filing_id, form) FROM offline_results
