-- The feed, staged all at once.
WITH payments_raw AS (SELECT * EXCLUDE (delivery_id, received_at) FROM payment_feed)
FROM {{ staged_payments }}
