-- uses: candidate_filings
SELECT company, year, cik, min(filing_id) AS filing_id, count(*) AS candidates,
       if(padded, 'padded', 'unpadded') AS matched_form
FROM candidate_filings GROUP BY ALL
