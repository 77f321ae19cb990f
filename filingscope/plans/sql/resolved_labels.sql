-- uses: formed_labels, resolve_filings
SELECT filing_id, variable, form, count(*) AS copies FROM formed_labels JOIN resolve_filings USING (company, year)
GROUP BY ALL
