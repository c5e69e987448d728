-- Every raw row, normalised, with the first strict rule that it breaks.
WITH tidy AS (
    SELECT * REPLACE (
        upper(trim(type, ' ')) AS type,
        trim(nameorig, ' ') AS nameorig,
        trim(namedest, ' ') AS namedest,
        coalesce(isflaggedfraud, 0) AS isflaggedfraud
    )
    FROM {{ finite_payments }}
)
SELECT *,
    CASE
        WHEN step IS NULL OR type IS NULL OR amount IS NULL OR isfraud IS NULL
            OR nameorig IS NULL OR nameorig = '' OR oldbalanceorg IS NULL OR newbalanceorig IS NULL
            OR namedest IS NULL OR namedest = '' OR oldbalancedest IS NULL OR newbalancedest IS NULL
            THEN 'MISSING_CRITICAL'
        WHEN type NOT IN ('PAYMENT', 'TRANSFER', 'CASH_OUT', 'DEBIT', 'CASH_IN') THEN 'INVALID_TYPE'
        WHEN amount <= 0 THEN 'NON_POSITIVE_AMOUNT'
        WHEN oldbalanceorg < 0 OR newbalanceorig < 0 OR oldbalancedest < 0 OR newbalancedest < 0
            THEN 'NEGATIVE_BALANCE'
        WHEN nameorig = namedest THEN 'SAME_SENDER_RECEIVER'
        WHEN type <> 'CASH_IN' AND oldbalanceorg < amount THEN 'INSUFFICIENT_FUNDS'
        WHEN type <> 'CASH_IN' AND abs(oldbalanceorg - amount - newbalanceorig) > 0.000001
            OR type = 'CASH_IN' AND abs(oldbalanceorg + amount - newbalanceorig) > 0.000001
            THEN 'SENDER_BALANCE_MISMATCH'
        WHEN type IN ('TRANSFER', 'CASH_IN') AND abs(oldbalancedest + amount - newbalancedest) > 0.000001
            THEN 'RECEIVER_BALANCE_MISMATCH'
    END AS reject_reason
FROM tidy
