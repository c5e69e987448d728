-- Fraud and alarms by type, size and emptied senders.
SELECT transaction_type,
    coalesce(amount >= (SELECT tile_threshold FROM {{ high_value_thresholds }}), false) AS is_high_value,
    newbalanceorig = 0 AS empties_sender,
    count(*) AS txn_count,
    count(*) FILTER (isfraud = 1) AS fraud_count,
    coalesce(sum(amount) FILTER (isfraud = 1), 0)::DECIMAL(28, 2) AS fraud_value,
    count(*) FILTER (isflaggedfraud = 1) AS flagged_count,
    {{ ratio(fraud_count; txn_count; 9; 6) }} AS fraud_share,
    {{ ratio(count(*) FILTER (isfraud = 1 AND isflaggedfraud = 1); flagged_count; 9; 6) }} AS flag_precision,
    {{ ratio(count(*) FILTER (isfraud = 1 AND isflaggedfraud = 1); fraud_count; 9; 6) }} AS flag_recall
FROM booked_payments
GROUP BY 1, 2, 3
