-- The histograms of frequency, value and recency.
WITH measures AS (
    SELECT unnest(['frequency', 'monetary', 'recency_days']) AS metric,
        unnest([frequency, monetary, recency_days]) AS value,
        unnest([99, 99, 100]) AS cap
    FROM {{ customer_features }}
)
SELECT * RENAME (row_count AS customers) FROM {{ binned }}
