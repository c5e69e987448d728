-- The features of `legs` that carry an `as_of_date` and a `threshold`.
WITH totals AS (
    SELECT customer_id, as_of_date,
        min(age)::INTEGER AS recency_days,
        count(*) AS frequency,
        sum(amount)::DECIMAL(28, 2) AS monetary, sum(isfraud) AS frauds,
        count(*) FILTER (amount >= threshold) AS large,
        count(*) FILTER (counterparty_type = 'MERCHANT') AS with_merchants,
        count(*) FILTER (age <= 7) AS txns_7d, count(*) FILTER (age <= 30) AS txns_30d,
        coalesce(sum(amount) FILTER (direction = 'OUT'), 0) AS sent
    FROM (SELECT *, as_of_date - txn_date AS age FROM legs)
    GROUP BY ALL
)
SELECT customer_id, recency_days, frequency, monetary,
    {{ ratio(monetary; frequency; 18; 2) }} AS avg_txn_amount,
    {{ ratio(frauds; frequency; 9; 6) }} AS fraud_rate,
    {{ ratio(large; frequency; 9; 6) }} AS high_value_ratio,
    {{ ratio(with_merchants; frequency; 9; 6) }} AS merchant_exposure_ratio,
    txns_7d, txns_30d,
    {{ ratio(txns_7d; txns_30d; 9; 6) }} AS velocity_7d_30d_ratio,
    (monetary - 2 * sent)::DECIMAL(28, 2) AS net_flow,
    as_of_date
FROM totals
