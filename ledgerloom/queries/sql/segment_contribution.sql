-- Segments ranked by value.
SELECT segment_label, customers, monetary AS segment_value,
    {{ ratio(monetary; customers; 28; 2) }} AS avg_value_per_customer,
    {{ ratio(monetary; sum(monetary) OVER (); 9; 6) }} AS value_contribution_pct,
    (dense_rank() OVER (ORDER BY monetary DESC))::INTEGER AS value_rank
FROM {{ segment_summary }}
ORDER BY value_rank
