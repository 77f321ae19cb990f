-- uses: formed_labels, latest_replies, reply_forms
SELECT company, year, variable, value AS ground_truth, coalesce(extracted_values, '') AS extracted_values,
       f.form IS NOT NULL AS match, reply_id, l.form
FROM (FROM formed_labels SEMI JOIN model_replies USING (company, year)) l
LEFT JOIN latest_replies USING (company, year, variable)
LEFT JOIN reply_forms f USING (reply_id, form)
