SELECT filing_id, year, split, nullif(ltrim(@stripped(cik), '0'), '') AS filer FROM filings
