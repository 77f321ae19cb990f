-- uses: parsed_replies
SELECT reply_id, status, len(answers)::INT AS value_count, extracted_values, echoed_variable, quote FROM parsed_replies
