-- The feature mart at the end of every month that has a payment.
WITH tiled AS (
    SELECT as_of_date, amount,
        ntile(100) OVER (PARTITION BY as_of_date ORDER BY amount) AS tile
    FROM (SELECT DISTINCT last_day(DATE '2020-01-01' + step) AS as_of_date FROM booked_payments)
    JOIN booked_payments ON DATE '2020-01-01' + step <= as_of_date
), legs AS (
    FROM (SELECT as_of_date, min(amount) FILTER (tile = 95) AS threshold FROM tiled GROUP BY ALL)
    JOIN {{ customer_activity }} ON txn_date <= as_of_date
)
FROM {{ features_of_legs }}
