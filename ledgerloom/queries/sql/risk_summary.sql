-- The risk figures of the business summary.
SELECT high_risk_pct, medium_risk_pct, avg_fraud_rate, high_band_fraud_rate FROM {{ business_metrics_report }}
