-- uses: formed_labels, resolve_filings, offline_forms
SELECT company, year, variable, value AS ground_truth, coalesce(extracted_values, '') AS extracted_values,
       f.form IS NOT NULL AS match, filing_id, l.form
FROM formed_labels l JOIN resolve_filings USING (company, year)
LEFT JOIN offline_extractions USING (filing_id, variable)
LEFT JOIN offline_forms f USING (filing_id, variable, form)
