-- Entries whose opening balance differs from the closing balance of the account's entry before.
WITH entries AS (
    SELECT origin_account_id AS account_id, transaction_sk, 'OUT' AS direction, step,
        oldbalanceorg AS opening_balance, newbalanceorig AS closing_balance
    FROM booked_payments
    UNION ALL
    SELECT destination_account_id, transaction_sk, 'IN', step, oldbalancedest, newbalancedest
    FROM booked_payments WHERE transaction_type <> 'PAYMENT'
)
SELECT account_id, transaction_sk, direction, step,
    lag(transaction_sk) OVER history AS previous_sk,
    lag(closing_balance) OVER history AS expected_balance,
    opening_balance,
    (opening_balance::DECIMAL(19, 2) - expected_balance)::DECIMAL(19, 2) AS difference
FROM entries
WINDOW history AS (PARTITION BY account_id ORDER BY step, transaction_sk, direction DESC)
QUALIFY difference <> 0
