-- uses: parsed_replies
SELECT q.request_id, count(DISTINCT variable)::INT AS answered,
       CASE answered WHEN 0 THEN 'none' WHEN (SELECT count(*) FROM variable_catalog) THEN 'complete'
            ELSE 'partial' END AS state,
       max(replied_at) AS last_reply_at
FROM filing_requests q
LEFT JOIN (FROM parsed_replies SEMI JOIN variable_catalog USING (variable) WHERE status = 'ok') r
    ON r.request_id = q.request_id AND replied_at BETWEEN requested_at AND requested_at + INTERVAL 10 MINUTE
GROUP BY q.request_id
