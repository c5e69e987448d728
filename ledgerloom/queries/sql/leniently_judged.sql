-- Every row of `delivered`, stripped of all white space, with the first lenient rule that it breaks.
WITH tidy AS (
    SELECT * EXCLUDE (outer_space) REPLACE (
        upper(regexp_replace(type, outer_space, '', 'g')) AS type,
        regexp_replace(nameorig, outer_space, '', 'g') AS nameorig,
        regexp_replace(namedest, outer_space, '', 'g') AS namedest,
        coalesce(isflaggedfraud, 0) AS isflaggedfraud
    )
    FROM (SELECT *, '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$' AS outer_space FROM delivered)
)
SELECT *,
    CASE
        WHEN step IS NULL OR type IS NULL OR amount IS NULL OR isfraud IS NULL
            OR nameorig IS NULL OR nameorig = '' OR oldbalanceorg IS NULL OR newbalanceorig IS NULL
            OR namedest IS NULL OR namedest = '' OR oldbalancedest IS NULL OR newbalancedest IS NULL
            THEN 'MISSING_CRITICAL'
        WHEN amount <= 0 THEN 'NON_POSITIVE_AMOUNT'
        WHEN oldbalanceorg < 0 OR newbalanceorig < 0 OR oldbalancedest < 0 OR newbalancedest < 0
            THEN 'NEGATIVE_BALANCE'
        WHEN nameorig = namedest THEN 'SAME_SENDER_RECEIVER'
        WHEN type NOT IN ('PAYMENT', 'TRANSFER', 'CASH_OUT', 'DEBIT', 'CASH_IN') THEN 'INVALID_TYPE'
    END AS reject_reason
FROM tidy
