-- Foreign-key values that the parent table lacks.
WITH orphans(child_column, missing_key) AS (
    SELECT 'origin_account_id', origin_account_id
    FROM booked_payments ANTI JOIN booked_accounts ON account_id = origin_account_id
    UNION ALL
    SELECT 'destination_account_id', destination_account_id
    FROM booked_payments ANTI JOIN booked_accounts ON account_id = destination_account_id
    UNION ALL
    SELECT 'customer_id', customer_id FROM booked_accounts ANTI JOIN booked_customers USING (customer_id)
)
SELECT *, count(*) AS child_rows FROM orphans GROUP BY ALL
