-- Customers by risk band.
SELECT risk_band, count(*) AS customers,
    {{ ratio(100 * count(*); sum(count(*)) OVER (); 9; 4) }} AS customer_pct,
    {{ ratio(sum(fraud_rate); count(*); 9; 4) }} AS avg_fraud_rate
FROM {{ customer_segments }}
GROUP BY risk_band
ORDER BY customers DESC
