-- The narrowest type and the gaps of each column of each delivered file.
WITH split AS {{ csv_fields }}, names AS (
    SELECT file_id,
        generate_subscripts(fields, 1)::INTEGER AS column_no,
        unnest(fields) AS name
    FROM split WHERE is_header
), cells AS (
    SELECT names.*, line_no, fields[column_no] AS cell
    FROM names LEFT JOIN split ON split.file_id = names.file_id AND NOT is_header
)
SELECT file_id, column_no, coalesce(name, '') AS column_name,
    CASE WHEN count(cell) = 0 THEN 'double'
         WHEN bool_and(regexp_full_match(cell, ' *[+-]?\d+ *')) AND count(try_cast(cell AS BIGINT)) = count(cell)
             THEN 'bigint'
         WHEN bool_and(regexp_full_match(cell, '(?i) *[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|nan|inf|infinity) *'))
             THEN 'double'
         ELSE 'string' END AS inferred_type,
    count(line_no) - count(cell) AS null_count
FROM cells
GROUP BY file_id, column_no, name
