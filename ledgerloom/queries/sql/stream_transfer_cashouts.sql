-- The transfer and cash-out pairs among the feed's payments.
WITH booked_payments AS (
    SELECT source_hash AS transaction_sk, step, type AS transaction_type, amount, isfraud,
        nameorig AS origin_account_id, namedest AS destination_account_id
    FROM {{ stream_stage_payments }}
)
SELECT * EXCLUDE (any_fraud)
    RENAME (transfer_sk AS transfer_hash, cashout_sk AS cashout_hash, account_id AS account_number)
FROM {{ transfer_cashout_pairs }}
