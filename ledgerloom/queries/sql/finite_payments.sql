-- The raw payments with NaN and infinity read as null.
SELECT * REPLACE (
    if(isfinite(amount), amount, NULL) AS amount,
    if(isfinite(oldbalanceorg), oldbalanceorg, NULL) AS oldbalanceorg,
    if(isfinite(newbalanceorig), newbalanceorig, NULL) AS newbalanceorig,
    if(isfinite(oldbalancedest), oldbalancedest, NULL) AS oldbalancedest,
    if(isfinite(newbalancedest), newbalancedest, NULL) AS newbalancedest
)
FROM payments_raw
