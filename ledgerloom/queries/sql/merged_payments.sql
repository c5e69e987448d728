-- The booked payments and those that the feed adds, without surrogate key and load time.
SELECT * EXCLUDE (transaction_sk, created_at) FROM booked_payments
UNION ALL BY NAME
FROM {{ added_payments }}
