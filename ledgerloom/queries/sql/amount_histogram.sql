-- The histogram of amounts.
WITH measures AS (SELECT 'amount' AS metric, amount::DECIMAL(28, 2) AS value, 99 AS cap FROM booked_payments)
SELECT * EXCLUDE (metric) FROM {{ binned }}
