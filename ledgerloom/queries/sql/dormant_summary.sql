-- The dormancy figures of the business summary.
SELECT dormant_pct, dormant_value FROM {{ business_metrics_report }}
