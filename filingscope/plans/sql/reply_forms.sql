-- uses: reply_values
SELECT DISTINCT reply_id, form FROM reply_values WHERE form IS NOT NULL
