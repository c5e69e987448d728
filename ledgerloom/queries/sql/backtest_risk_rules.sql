-- The risk bands and scores of 90 days ago against the fraud since.
WITH earlier_payments AS (FROM booked_payments QUALIFY step <= max(step) OVER () - 90), scored AS (
    WITH booked_payments AS (FROM earlier_payments)
    SELECT customer_id, risk_band,
        0.50 * fraud_rate + 0.20 * high_value_ratio + 0.20 * coalesce(velocity_7d_30d_ratio, 0)
            + 0.10 * merchant_exposure_ratio AS score
    FROM {{ customer_segments }}
), later AS (
    SELECT customer_id, bool_or(isfraud = 1) AS has_fraud, sum(amount) FILTER (isfraud = 1) AS value
    FROM {{ customer_activity }}
    WHERE txn_date > (SELECT DATE '2020-01-01' + (max(step) - 90) FROM booked_payments)
    GROUP BY customer_id
), members AS (
    SELECT coalesce(risk_band, 'NEW') AS risk_band, score, has_fraud, value
    FROM scored FULL JOIN later USING (customer_id)
    UNION ALL
    SELECT 'ALL_SCORED', score, has_fraud, value FROM scored LEFT JOIN later USING (customer_id)
), areas AS (
    SELECT risk_band, {{ ratio(sum(1 + sign(fraud.score - clean.score)); 2 * count(*); 9; 6) }} AS score_auc
    FROM members AS fraud JOIN members AS clean USING (risk_band)
    WHERE fraud.has_fraud AND NOT clean.has_fraud
    GROUP BY risk_band
)
SELECT risk_band, count(*) AS customers, count(has_fraud) AS active_customers,
    count(*) FILTER (has_fraud) AS fraud_customers, coalesce(sum(value), 0)::DECIMAL(28, 2) AS fraud_value,
    {{ ratio(count(*) FILTER (has_fraud); count(has_fraud); 9; 6) }} AS hit_rate, any_value(score_auc) AS score_auc
FROM members LEFT JOIN areas USING (risk_band)
GROUP BY risk_band
