-- uses: latest_replies, reply_values
SELECT company, year, variable,
       (row_number() OVER (PARTITION BY company, year, variable ORDER BY min(pos)) - 1)::INT AS value_pos,
       answer AS value, count(*)::INT AS occurrences
FROM latest_replies JOIN reply_values USING (reply_id) GROUP BY company, year, variable, answer
