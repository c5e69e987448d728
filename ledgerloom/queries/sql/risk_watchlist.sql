-- Risky customers, with the fraction of all others who score higher.
WITH scored AS (
    SELECT *, coalesce(velocity_7d_30d_ratio, 0)::DECIMAL(9, 6) AS velocity,
        -- The weights of the composite risk score.
        0.50 * fraud_rate + 0.20 * high_value_ratio + 0.20 * velocity + 0.10 * merchant_exposure_ratio AS score
    FROM {{ customer_segments }}
)
SELECT customer_id, segment_label, risk_band, fraud_rate, high_value_ratio, merchant_exposure_ratio,
    velocity AS velocity_7d_30d_ratio, monetary,
    {{ ratio(score; 1; 9; 6) }} AS composite_risk_score,
    {{ ratio(rank() OVER (ORDER BY score DESC) - 1; greatest(1, count(*) OVER () - 1); 9; 6) }} AS risk_percentile
FROM scored
QUALIFY risk_band <> 'LOW'
ORDER BY score DESC
