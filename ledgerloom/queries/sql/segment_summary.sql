-- Each segment's share of customers and of value.
SELECT segment_label, count(*) AS customers,
    {{ ratio(100 * count(*); sum(count(*)) OVER (); 9; 4) }} AS customer_pct,
    sum(monetary)::DECIMAL(28, 2) AS monetary,
    {{ ratio(100 * sum(monetary); sum(sum(monetary)) OVER (); 9; 4) }} AS revenue_pct
FROM {{ customer_segments }}
GROUP BY segment_label
ORDER BY customers DESC
