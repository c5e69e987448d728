-- The delivered lines read by position, with their file.
WITH records AS (FROM {{ csv_fields }} WHERE NOT is_header)
FROM {{ typed_records }}
