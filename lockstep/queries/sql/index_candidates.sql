-- The index lines that look like Form 4, with their fields if they have all five.
SELECT index_date, line,
    unnest(regexp_extract(
        line,
        '^(4(?:/\w+)?)[\s\pZ]{2,}(.+?)[\s\pZ]{2,}(\d{1,10})[\s\pZ]{2,}(\d{8})[\s\pZ]{2,}'
            || '(edgar/data/\d+/\d{10}-\d\d-\d{6}\.txt)[\s\pZ]*$',
        ['form_type', 'company', 'cik', 'filed', 'txt_path']))
FROM index_lines
WHERE regexp_matches(line, '^[\s\pZ]*4([/\s\pZ]|$)')
