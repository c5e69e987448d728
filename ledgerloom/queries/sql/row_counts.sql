-- The size of each input table.
SELECT 'payments_raw' AS table_name, count(*) AS row_count FROM payments_raw
UNION ALL SELECT 'payment_lines', count(*) FROM payment_lines
UNION ALL SELECT 'payment_feed', count(*) FROM payment_feed
UNION ALL SELECT 'booked_payments', count(*) FROM booked_payments
UNION ALL SELECT 'booked_accounts', count(*) FROM booked_accounts
UNION ALL SELECT 'booked_customers', count(*) FROM booked_customers
