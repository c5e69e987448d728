-- Payments by type.
SELECT transaction_type,
    count(*) AS txn_count
FROM booked_payments GROUP BY ALL ORDER BY txn_count DESC
