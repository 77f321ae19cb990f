-- uses: latest_extractions, offline_forms, reply_forms, formed_labels
WITH cases AS (
    SELECT company, year, variable, filing_id, retry, if(status = 'ok', reply_id, NULL) AS reply_id,
           CASE WHEN status = 'ok' THEN 'recorded' WHEN retry THEN 'asked' ELSE 'no_chunks' END AS source,
           if(retry, o.extracted_values, l.extracted_values) AS extracted_values
    FROM latest_extractions l JOIN resolve_filings USING (company, year)
    JOIN offline_extractions o USING (filing_id, variable)
)
SELECT company, year, variable, source, reply_id, extracted_values, count(labelled) AS total,
       count(r.form) AS matched_before, count(if(retry, o.form, r.form)) AS matched_after
FROM cases LEFT JOIN (SELECT *, true AS labelled FROM formed_labels) USING (company, year, variable)
LEFT JOIN reply_forms r USING (reply_id, form) LEFT JOIN offline_forms o USING (filing_id, variable, form)
GROUP BY ALL
