-- Every account that a chain of transfers in time order reaches from a fraudulent one.
WITH RECURSIVE transfers AS (FROM booked_payments WHERE transaction_type = 'TRANSFER'),
visits(account_id, arrived, direct) AS (
    SELECT destination_account_id, step, true FROM transfers WHERE isfraud = 1
    UNION
    SELECT destination_account_id, step, false
    FROM visits JOIN transfers ON origin_account_id = account_id AND step >= arrived
), reached AS (
    SELECT account_id,
        min(arrived) AS first_step,
        bool_or(direct) AS is_direct
    FROM visits GROUP BY account_id
)
SELECT reached.*, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS onward_value
FROM reached LEFT JOIN transfers ON origin_account_id = account_id AND step >= first_step
GROUP BY ALL
