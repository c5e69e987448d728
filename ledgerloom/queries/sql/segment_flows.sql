-- Payments from segment to segment.
WITH segments AS (SELECT customer_id, segment_label FROM {{ customer_segments }})
SELECT sender.segment_label AS sender_segment, receiver.segment_label AS receiver_segment,
    count(*) AS txn_count,
    sum(amount)::DECIMAL(28, 2) AS txn_value,
    count(*) FILTER (isfraud = 1) AS fraud_count,
    {{ ratio(sum(amount); sum(sum(amount)) OVER (PARTITION BY sender_segment); 9; 6) }} AS sender_share
FROM {{ held_payments }}
JOIN segments sender ON sender.customer_id = sender_id
JOIN segments receiver ON receiver.customer_id = receiver_id
GROUP BY sender_segment, receiver_segment
