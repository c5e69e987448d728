-- The figures of the business summary.
WITH of_customers AS (
    SELECT {{ ratio(100 * min(place) FILTER (5 * so_far >= 4 * total); count(*); 9; 4) }} AS pareto_customer_pct,
        {{ ratio(100 * arg_min(so_far, place) FILTER (5 * so_far >= 4 * total); sum(monetary); 9; 4) }}
            AS pareto_value_pct,
        {{ ratio(100 * sum(monetary) FILTER (place <= greatest(1, customers // 5)); sum(monetary); 9; 4) }}
            AS top20_value_pct,
        {{ ratio(100 * count(*) FILTER (risk_band = 'HIGH'); count(*); 9; 4) }} AS high_risk_pct,
        {{ ratio(100 * count(*) FILTER (risk_band = 'MEDIUM'); count(*); 9; 4) }} AS medium_risk_pct,
        {{ ratio(sum(fraud_rate); count(*); 9; 4) }} AS avg_fraud_rate,
        {{ ratio(sum(fraud_rate) FILTER (risk_band = 'HIGH'); count(*) FILTER (risk_band = 'HIGH'); 9; 4) }}
            AS high_band_fraud_rate,
        {{ ratio(100 * count(*) FILTER (recency_days > 90); count(*); 9; 4) }} AS dormant_pct,
        coalesce(sum(monetary) FILTER (recency_days > 90), 0)::DECIMAL(28, 2) AS dormant_value
    FROM {{ customers_by_value }}
), of_payments AS (
    SELECT count(*) AS txn_count, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS total_value,
        {{ ratio(sum(amount); count(*); 20; 4) }} AS avg_txn_amount,
        {{ ratio(100 * sum(isfraud); count(*); 9; 4) }} AS fraud_pct
    FROM booked_payments
)
FROM of_customers POSITIONAL JOIN of_payments
