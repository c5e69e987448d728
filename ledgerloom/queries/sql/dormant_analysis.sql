-- Dormant customers by bucket.
SELECT dormant_bucket,
    count(*) AS dormant_customers,
    sum(monetary)::DECIMAL(28, 2) AS dormant_value,
    {{ ratio(sum(monetary); count(*); 28; 2) }} AS avg_dormant_value,
    {{ ratio(count(*) FILTER (risk_band = 'HIGH'); count(*); 9; 6) }} AS high_risk_ratio
FROM {{ dormant_members }}
GROUP BY ALL
ORDER BY 2 DESC
