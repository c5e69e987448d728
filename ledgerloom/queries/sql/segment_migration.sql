-- Segments 90 days ago against segments now.
WITH earlier_payments AS (FROM booked_payments QUALIFY step <= max(step) OVER () - 90), earlier AS (
    WITH booked_payments AS (FROM earlier_payments)
    SELECT customer_id, segment_label AS earlier_label FROM {{ customer_segments }}
)
SELECT coalesce(earlier_label, 'NEW') AS from_segment, segment_label AS to_segment,
    count(*) AS customers, sum(monetary)::DECIMAL(28, 2) AS monetary,
    {{ ratio(count(*); sum(count(*)) OVER (PARTITION BY from_segment); 9; 6) }} AS from_share
FROM {{ customer_segments }} LEFT JOIN earlier USING (customer_id)
GROUP BY from_segment, to_segment
