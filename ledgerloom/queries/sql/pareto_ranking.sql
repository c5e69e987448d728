-- Customers by value, with their running shares.
SELECT customer_id, monetary AS customer_value, place AS value_rank,
    {{ ratio(monetary; total; 9; 6) }} AS value_share_pct,
    {{ ratio(so_far; total; 9; 6) }} AS cumulative_value_pct,
    {{ ratio(place; customers; 9; 6) }} AS cumulative_customer_pct,
    if(total <> 0 AND 5 * so_far * sign(total) <= 4 * abs(total), 'TOP_80_VALUE_CLUSTER', 'LONG_TAIL') AS pareto_band
FROM {{ customers_by_value }}
ORDER BY place
