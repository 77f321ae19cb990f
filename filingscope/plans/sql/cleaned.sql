-- Text with single spaces between its words.
trim(regexp_replace(coalesce(<1>, ''), '[\x09-\x0D\x1C-\x1F\x85\p{Z}]+', ' ', 'g'), ' ')
