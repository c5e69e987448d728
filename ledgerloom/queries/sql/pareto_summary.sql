-- The concentration figures of the business summary.
SELECT pareto_customer_pct, pareto_value_pct, top20_value_pct FROM {{ business_metrics_report }}
