-- Trailing activity on each day on which a customer was active.
WITH activity AS {{ customer_activity }}
SELECT customer_id, day AS txn_date,
    count(*) FILTER (activity.txn_date = day) AS txns_day,
    count(*) FILTER (activity.txn_date >= day - 7) AS txns_7d,
    count(*) AS txns_30d,
    sum(amount)::DECIMAL(28, 2) AS amount_30d,
    {{ ratio(txns_7d; txns_30d; 9; 6) }} AS velocity_7d_30d_ratio
FROM (SELECT DISTINCT customer_id, txn_date AS day FROM activity) JOIN activity USING (customer_id)
WHERE activity.txn_date BETWEEN day - 30 AND day
GROUP BY customer_id, day
