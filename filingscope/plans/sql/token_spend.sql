-- uses: latest_replies
WITH fates AS (
    SELECT model, variable, coalesce(prompt_tokens, 0)::BIGINT + coalesce(completion_tokens, 0) AS used,
           CASE WHEN status <> 'ok' THEN 'unusable' WHEN reply_id IN (SELECT reply_id FROM latest_replies) THEN 'in_use'
                ELSE 'superseded' END AS fate
    FROM parsed_replies
)
SELECT model, variable, count(*) AS calls, sum(used)::BIGINT AS tokens,
       sum(if(fate = 'in_use', used, 0))::BIGINT AS in_use, sum(if(fate = 'superseded', used, 0))::BIGINT AS superseded,
       sum(if(fate = 'unusable', used, 0))::BIGINT AS unusable,
       coalesce((superseded + unusable) / nullif(tokens, 0), 0) AS wasted_share
FROM fates GROUP BY model, variable
