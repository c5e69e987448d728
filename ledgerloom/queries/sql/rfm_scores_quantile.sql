-- The scores by quantiles of rank.
WITH features AS (SELECT customer_id, recency_days, frequency, monetary FROM {{ customer_features }})
FROM {{ quantile_scored }}
