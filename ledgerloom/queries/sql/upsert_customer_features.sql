-- The feature mart computed afresh over the merged tables.
WITH known AS (SELECT customer_id FROM {{ customer_activity }}),
all_payments AS {{ merged_payments }},
all_accounts AS {{ merged_accounts }}
SELECT *, customer_id NOT IN (FROM known) AS is_new
FROM (WITH booked_payments AS (FROM all_payments), booked_accounts AS (FROM all_accounts) FROM {{ customer_features }})
