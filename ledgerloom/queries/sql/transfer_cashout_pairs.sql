-- Transfers whose receiver cashes out 90% to 100% of them within a week.
SELECT transfer.transaction_sk AS transfer_sk,
    cashout.transaction_sk AS cashout_sk,
    cashout.origin_account_id AS account_id,
    cashout.step - transfer.step AS days_between,
    transfer.amount AS transfer_amount,
    cashout.amount AS cashout_amount,
    transfer.isfraud = 1 OR cashout.isfraud = 1 AS any_fraud
FROM booked_payments transfer
JOIN booked_payments cashout ON cashout.origin_account_id = transfer.destination_account_id
WHERE transfer.transaction_type = 'TRANSFER' AND cashout.transaction_type = 'CASH_OUT'
    AND days_between BETWEEN 0 AND 7
    AND cashout_amount BETWEEN 0.9 * transfer_amount::DECIMAL(20, 2) AND transfer_amount
