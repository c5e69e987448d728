-- The cube of month, type and sender risk band.
WITH described AS (
    SELECT strftime(DATE '2020-01-01' + step, '%Y-%m-01') AS month,
        transaction_type AS kind,
        coalesce(risk_band, 'UNKNOWN') AS band, amount, isfraud, origin_account_id
    FROM booked_payments
    LEFT JOIN booked_accounts ON account_id = origin_account_id
    LEFT JOIN {{ customer_segments }} USING (customer_id)
)
SELECT coalesce(month, 'ALL') AS month_start,
    coalesce(kind, 'ALL') AS transaction_type,
    coalesce(band, 'ALL') AS sender_band,
    count(*) AS txn_count,
    sum(amount)::DECIMAL(28, 2) AS txn_value,
    count(DISTINCT origin_account_id) AS senders,
    {{ ratio(sum(isfraud); count(*); 9; 6) }} AS fraud_rate
FROM described
GROUP BY CUBE (month, kind, band)
HAVING txn_count > 0
