-- uses: parsed_replies
SELECT model, date_trunc('hour', replied_at) AS hour_start, count(*) AS replies,
       count(*) FILTER (status = 'failed') AS failed, count(*) FILTER (status = 'unparsable') AS unparsable,
       (coalesce(sum(prompt_tokens), 0) + coalesce(sum(completion_tokens), 0))::BIGINT AS tokens,
       max(latency_ms) AS max_latency_ms
FROM parsed_replies GROUP BY ALL
