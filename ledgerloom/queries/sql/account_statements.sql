-- Each account's months, from its balance on every single day.
WITH entries AS (
    SELECT origin_account_id AS account_id, DATE '2020-01-01' + step AS day, transaction_sk, 0 AS side, amount,
        transaction_type = 'CASH_IN' AS is_credit, oldbalanceorg AS opening, newbalanceorig AS closing
    FROM booked_payments
    UNION ALL
    SELECT destination_account_id, DATE '2020-01-01' + step, transaction_sk, 1, amount,
        true, oldbalancedest, newbalancedest
    FROM booked_payments WHERE transaction_type <> 'PAYMENT'
), statements AS (
    FROM (
        SELECT account_id, min(day) AS first_day, first(opening ORDER BY day, transaction_sk, side) AS first_opening
        FROM entries GROUP BY account_id
    )
    JOIN (SELECT DISTINCT date_trunc('month', DATE '2020-01-01' + step)::DATE AS month FROM booked_payments)
        ON first_day <= last_day(month)
), balances AS (
    SELECT account_id, month, day, coalesce(closing, first_opening) AS balance
    FROM (SELECT *, month + unnest(range(-1, day(last_day(month))))::INTEGER AS day FROM statements)
    ASOF LEFT JOIN (
        SELECT account_id, day, last(closing ORDER BY transaction_sk, side) AS closing FROM entries GROUP BY ALL
    ) USING (account_id, day)
), monthly_balances AS (
    SELECT account_id, month, arg_min(balance, day) AS opening_balance, arg_max(balance, day) AS closing_balance,
        {{ ratio(sum(balance) FILTER (day >= month); count(*) - 1; 18; 2) }} AS avg_daily_balance
    FROM balances GROUP BY ALL
), turnover AS (
    SELECT account_id, date_trunc('month', day)::DATE AS month, count(*) AS booked,
        sum(amount) FILTER (is_credit) AS credited, sum(amount) FILTER (NOT is_credit) AS debited
    FROM entries GROUP BY ALL
)
SELECT account_id, month::VARCHAR AS month_start, coalesce(booked, 0) AS entries, opening_balance,
    coalesce(credited, 0)::DECIMAL(28, 2) AS credits, coalesce(debited, 0)::DECIMAL(28, 2) AS debits, closing_balance,
    (debits - credits + closing_balance - opening_balance)::DECIMAL(28, 2) AS unexplained, avg_daily_balance
FROM monthly_balances LEFT JOIN turnover USING (account_id, month)
