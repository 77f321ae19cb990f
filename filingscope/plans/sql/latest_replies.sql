-- uses: parsed_replies
SELECT * FROM parsed_replies
QUALIFY row_number() OVER (PARTITION BY company, year, variable ORDER BY replied_at DESC, reply_id DESC) = 1
