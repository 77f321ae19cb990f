-- uses: label_forms, reply_forms
WITH hits AS (
    SELECT reply_id, list(form) AS forms
    FROM parsed_replies JOIN reply_forms USING (reply_id) JOIN label_forms USING (company, year, variable, form)
    GROUP BY ALL
), steps AS (
    SELECT reply_id, lag(reply_id) OVER history AS previous_reply_id, company, year, variable,
           coalesce(forms, []) AS later, coalesce(lag(forms) OVER history, []) AS earlier,
           model <> lag(model) OVER history AS model_changed
    FROM parsed_replies LEFT JOIN hits USING (reply_id)
    WINDOW history AS (PARTITION BY company, year, variable ORDER BY replied_at, reply_id)
)
SELECT reply_id, previous_reply_id, company, year, variable,
       (len(later) - len(list_intersect(later, earlier)))::INT AS gained,
       (len(earlier) - len(list_intersect(later, earlier)))::INT AS lost, model_changed
FROM steps WHERE previous_reply_id IS NOT NULL AND gained + lost > 0
