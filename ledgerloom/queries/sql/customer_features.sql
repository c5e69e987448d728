-- The feature mart.
WITH basis AS {{ high_value_thresholds }}, legs AS (
    SELECT *, (SELECT as_of_date FROM basis) AS as_of_date, (SELECT tile_threshold FROM basis) AS threshold
    FROM {{ customer_activity }}
)
FROM {{ features_of_legs }}
