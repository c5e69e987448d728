-- Monthly totals over the booked and the added payments.
SELECT strftime(DATE '2020-01-01' + step, '%Y-%m-01') AS month_start,
    count(*) AS txn_count,
    sum(amount)::DECIMAL(28, 2) AS txn_value,
    sum(isfraud)::BIGINT AS fraud_sum,
    count(*) FILTER (transaction_sk IS NULL) AS added_count,
    coalesce(sum(amount) FILTER (transaction_sk IS NULL), 0)::DECIMAL(28, 2) AS added_value,
    CASE added_count WHEN 0 THEN 'UNCHANGED' WHEN txn_count THEN 'INSERTED' ELSE 'UPDATED' END AS change_kind
FROM (FROM booked_payments UNION ALL BY NAME FROM {{ added_payments }})
GROUP BY month_start
