-- Pairs of accounts with payments on four days or more, at nearly even gaps.
WITH days AS (
    SELECT origin_account_id, destination_account_id, step, sum(amount) AS amount,
        step - lag(step) OVER (PARTITION BY origin_account_id, destination_account_id ORDER BY step) AS gap
    FROM booked_payments
    GROUP BY origin_account_id, destination_account_id, step
)
SELECT origin_account_id, destination_account_id, count(*) AS payment_days,
    {{ ratio(sum(gap); count(gap); 12; 2) }} AS avg_gap_days,
    {{ ratio(sum(amount); count(*); 28; 2) }} AS avg_amount,
    DATE '2020-01-01' + max(step) AS last_date,
    last_date + round(avg_gap_days)::INTEGER AS next_due_date
FROM days
GROUP BY origin_account_id, destination_account_id
HAVING payment_days >= 4 AND 2 * max(gap) <= 3 * min(gap)
