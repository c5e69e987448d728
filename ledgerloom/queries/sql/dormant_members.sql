-- The dormant customers of the segment mart, with their bucket.
SELECT *,
    CASE
        WHEN recency_days <= 180 THEN 'DORMANT_91_180'
        WHEN recency_days <= 365 THEN 'DORMANT_181_365'
        ELSE 'DORMANT_365_PLUS'
    END AS dormant_bucket
FROM {{ customer_segments }}
WHERE recency_days > 90 AND txns_30d = 0
