-- Returns after more than 90 idle days, with the 30 days that follow.
WITH activity AS {{ customer_activity }}, comebacks AS (
    SELECT customer_id,
        txn_date AS return_date,
        lag(txn_date) OVER (PARTITION BY customer_id ORDER BY txn_date) AS last_active_date,
        (return_date - last_active_date)::INTEGER AS idle_days
    FROM activity
    QUALIFY idle_days > 90
)
SELECT comebacks.*, count(*) AS txns_after, sum(amount)::DECIMAL(28, 2) AS amount_after
FROM comebacks JOIN activity USING (customer_id)
WHERE txn_date BETWEEN return_date AND return_date + 30
GROUP BY ALL
