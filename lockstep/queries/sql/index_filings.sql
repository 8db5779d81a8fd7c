-- uses: index_candidates
SELECT index_date, form_type, regexp_replace(company, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS company_name, cik,
    TRY_CAST(filed[1:4] || '-' || filed[5:6] || '-' || filed[7:8] AS DATE) AS date_filed, txt_path,
    'https://filings.example/Archives/' || txt_path[:-5] AS accession_url,
    accession_url || '/' || txt_path[-24:-5] || '-index.htm' AS index_url
FROM index_candidates
WHERE length(cik) >= 7
