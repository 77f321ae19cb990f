-- uses: reply_results
SELECT l.company, l.year, l.variable, reply_id, count(match) AS total, count(*) FILTER (match) AS matched
FROM latest_replies l LEFT JOIN reply_results USING (reply_id) GROUP BY ALL
