-- Both high-value thresholds and the as-of date.
WITH placed AS (
    SELECT step, amount, ntile(100) OVER ascending AS tile,
        abs(row_number() OVER ascending - 1 - 0.95 * (count(*) OVER () - 1)) AS distance
    FROM booked_payments
    WINDOW ascending AS (ORDER BY amount)
)
SELECT count(*) AS txn_count,
    min(amount) FILTER (tile = 95) AS tile_threshold,
    (sum(amount::DECIMAL(20, 2) * (1 - least(distance, 1))::DECIMAL(3, 2)))::DECIMAL(20, 4) AS quantile_threshold,
    DATE '2020-01-01' + max(step) AS as_of_date
FROM placed
