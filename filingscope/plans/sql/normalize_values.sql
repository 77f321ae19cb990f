-- uses: formed_labels, reply_values
SELECT value AS raw_value, CASE form[1] WHEN 'n' THEN 'number' WHEN 't' THEN 'text' ELSE 'null' END AS kind,
       @form_number(form) AS norm_number, @form_text(form) AS norm_text
FROM (SELECT value, form FROM formed_labels UNION SELECT answer, form FROM reply_values) WHERE value IS NOT NULL
