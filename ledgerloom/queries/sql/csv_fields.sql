-- Each file's header and non-blank later lines, split into unquoted fields; an empty field is null.
SELECT file_id, line_no, line_no = min(line_no) OVER (PARTITION BY file_id) AS is_header,
    [nullif(if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field), '')
     FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
FROM payment_lines
QUALIFY is_header OR NOT regexp_full_match(line_text, '[\t-\r\x1c-\x1f\x85\pZ]*')
