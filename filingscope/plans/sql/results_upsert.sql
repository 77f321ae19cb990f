-- uses: score_replies
SELECT s.*, if(last_reply_at < TIMESTAMP '2024-03-15', 1, 2) AS written_in
FROM score_replies s
JOIN (SELECT company, year, max(replied_at) AS last_reply_at FROM model_replies GROUP BY ALL) USING (company, year)
