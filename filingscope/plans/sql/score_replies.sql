-- uses: reply_results
SELECT * EXCLUDE (reply_id, form) FROM reply_results
