-- The size of each table after a refresh from the delivered files.
WITH payments_raw AS {{ load_raw_csv }}, judged AS {{ validate_payments }},
staged AS (FROM judged WHERE reject_reason IS NULL)
SELECT 'raw' AS table_name, count(*) AS row_count FROM payments_raw
UNION ALL
SELECT 'staging_transactions_rejects', count(reject_reason) FROM judged
UNION ALL
SELECT unnest(['staging_transactions', 'fact_transaction']), count(*) FROM staged
UNION ALL
SELECT unnest(['dim_customer', 'dim_account', 'mart_customer_features', 'mart_customer_segments']), count(*)
FROM {{ accounts_of_staged }}
