-- Two legs per payment.
SELECT unnest([sender_id, receiver_id]) AS customer_id,
    source_hash,
    DATE '2020-01-01' + step AS txn_date,
    amount, isfraud,
    unnest(['OUT', 'IN']) AS direction,
    unnest([receiver_type, sender_type]) AS counterparty_type
FROM {{ held_payments }}
