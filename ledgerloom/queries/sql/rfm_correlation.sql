-- The Pearson correlations of recency, frequency and value.
WITH measures AS (
    SELECT unnest(['recency_days', 'frequency', 'monetary']) AS metric,
        unnest([recency_days, frequency, monetary]) AS value,
        *
    FROM {{ customer_features }}
)
SELECT metric, try_cast(corr(value, COLUMNS(['recency_days', 'frequency', 'monetary'])) AS DECIMAL(5, 4))
FROM (VALUES ('recency_days'), ('frequency'), ('monetary')) metrics(metric) LEFT JOIN measures USING (metric)
GROUP BY metric
