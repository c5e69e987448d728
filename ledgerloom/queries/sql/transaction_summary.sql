-- The payment figures of the business summary.
SELECT txn_count, total_value, avg_txn_amount, fraud_pct FROM {{ business_metrics_report }}
