-- The segment mart with each customer's place by value, the value up to there, and the grand totals.
SELECT *, count(*) OVER downwards AS place, sum(monetary) OVER downwards AS so_far,
    count(*) OVER () AS customers, sum(monetary) OVER () AS total
FROM {{ customer_segments }}
WINDOW downwards AS (ORDER BY monetary DESC, customer_id)
