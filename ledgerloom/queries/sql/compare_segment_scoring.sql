-- Segments under the default scores against segments under quantile scores.
WITH by_quantile AS (
    WITH features AS {{ customer_features }}, scored AS {{ quantile_scored }}
    SELECT customer_id, segment_label AS quantile_segment FROM {{ segments_of_scored }}
)
SELECT segment_label AS default_segment,
    quantile_segment,
    count(*) AS customers,
    sum(monetary)::DECIMAL(28, 2) AS monetary
FROM {{ customer_segments }} JOIN by_quantile USING (customer_id)
GROUP BY ALL
