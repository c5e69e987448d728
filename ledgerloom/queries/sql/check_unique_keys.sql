-- Key values that occur more than once.
WITH keys(table_name, key_column, key_value) AS (
    SELECT 'booked_customers', 'customer_id', customer_id FROM booked_customers
    UNION ALL SELECT 'booked_customers', 'external_party_ref', external_party_ref FROM booked_customers
    UNION ALL SELECT 'booked_accounts', 'account_id', account_id FROM booked_accounts
    UNION ALL SELECT 'booked_accounts', 'account_number', account_number FROM booked_accounts
    UNION ALL SELECT 'booked_payments', 'transaction_sk', transaction_sk::VARCHAR FROM booked_payments
    UNION ALL SELECT 'booked_payments', 'source_hash', source_hash FROM booked_payments
    UNION ALL SELECT 'lenient_staging', 'source_hash', source_hash FROM {{ leniently_staged_payments }}
)
SELECT *, count(*) AS row_count FROM keys GROUP BY ALL HAVING row_count > 1
