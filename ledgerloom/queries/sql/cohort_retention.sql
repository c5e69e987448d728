-- Activity of each monthly intake in each later month.
WITH dated AS (SELECT *, min(txn_date) OVER (PARTITION BY customer_id) AS joined FROM {{ customer_activity }})
SELECT strftime(joined, '%Y-%m-01') AS cohort_month,
    date_diff('month', joined, txn_date)::INTEGER AS months_since,
    max(count(DISTINCT customer_id)) OVER (PARTITION BY cohort_month) AS cohort_size,
    count(DISTINCT customer_id) AS active_customers,
    sum(amount)::DECIMAL(28, 2) AS monetary,
    {{ ratio(active_customers; cohort_size; 9; 6) }} AS retention
FROM dated
GROUP BY cohort_month, months_since
