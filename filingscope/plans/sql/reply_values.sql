-- uses: parsed_replies
SELECT *, @canonical_form(answer) AS form
FROM (SELECT reply_id, unnest(answers) AS answer, generate_subscripts(answers, 1) AS pos FROM parsed_replies)
WHERE answer IS NOT NULL
