-- uses: label_forms, latest_replies, reply_forms
WITH per_case AS (
    SELECT model, variable, count(*) AS wanted, count(f.form) AS found,
           (SELECT count(*) FROM reply_forms e WHERE e.reply_id = l.reply_id) AS given
    FROM latest_replies l JOIN label_forms USING (company, year, variable) LEFT JOIN reply_forms f
        USING (reply_id, form)
    GROUP BY model, variable, l.reply_id
)
SELECT model, variable, count(*) AS cases, sum(wanted)::BIGINT AS labels, sum(given)::BIGINT AS extracted,
       sum(found)::BIGINT AS correct, coalesce(correct / nullif(extracted, 0), 0) AS precision,
       correct / labels AS recall, 2 * correct / (labels + extracted) AS f1
FROM per_case GROUP BY model, variable
