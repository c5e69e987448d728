-- The default scores.
WITH features AS (SELECT customer_id, recency_days, frequency, monetary FROM {{ customer_features }})
FROM {{ tile_scored }}
