-- The population stability index of each feature over the last 90 days.
WITH earlier_payments AS (FROM booked_payments QUALIFY step <= max(step) OVER () - 90), marts AS (
    SELECT *, true AS is_present FROM {{ customer_features }}
    UNION ALL
    (WITH booked_payments AS (FROM earlier_payments) SELECT *, false FROM {{ customer_features }})
), bins AS (
    SELECT feature,
        count(*) FILTER (NOT is_present) AS earlier,
        count(*) FILTER (is_present) AS present,
        (earlier + 0.5) / sum(earlier + 0.5) OVER (PARTITION BY feature) AS earlier_share,
        (present + 0.5) / sum(present + 0.5) OVER (PARTITION BY feature) AS present_share
    FROM (SELECT is_present, COLUMNS('recency|frequency|monetary|amount|_rat|flow')::DOUBLE FROM marts)
    UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE is_present)))
    GROUP BY feature, sign(value), floor(log2(nullif(abs(value), 0)) + 1e-12)
)
SELECT feature,
    sum(earlier)::BIGINT AS earlier_customers,
    sum(present)::BIGINT AS customers,
    sum((present_share - earlier_share) * ln(present_share / earlier_share))::DECIMAL(9, 6) AS stability_index,
    if(stability_index < 0.1, 'STABLE', if(stability_index < 0.25, 'MODERATE', 'MAJOR')) AS drift
FROM bins
GROUP BY feature
