-- Size, gaps, repeats and outliers of the raw payments.
WITH numbered AS (SELECT *, row_number() OVER (PARTITION BY payment) AS copy_no FROM {{ finite_payments }} payment)
SELECT count(*) AS total_rows,
    count(*) - count(nullif(trim(COLUMNS(* EXCLUDE copy_no)::VARCHAR, ' '), '')) AS "\0_nulls",
    count(*) FILTER (copy_no = 2) AS duplicate_groups,
    count(*) FILTER (copy_no >= 2) AS duplicate_rows,
    (SELECT count(*) FROM {{ amount_outliers }}) AS amount_outlier_rows
FROM numbered
