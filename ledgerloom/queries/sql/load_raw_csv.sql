-- The delivered lines read by position.
SELECT * EXCLUDE (file_id) FROM {{ stream_csv_landing }}
