-- uses: reply_forms
SELECT variable, form[2:] AS value, count(*) AS occurrences, sum(count(*)) OVER (PARTITION BY variable)::BIGINT AS total
FROM parsed_replies JOIN reply_forms USING (reply_id) WHERE @form_text(form) <> '' GROUP BY variable, form
