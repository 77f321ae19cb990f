-- uses: trial_extractions, resolved_labels
SELECT * FROM resolved_labels JOIN (
    SELECT DISTINCT size, overlap, top_k, mode, filing_id, variable, @canonical_form(answer) AS form
    FROM (SELECT *, unnest(answers) AS answer FROM trial_extractions)
) USING (filing_id, variable, form)
