-- The booked payments whose two accounts are known, with both holders.
SELECT booked_payments.*,
    sender.customer_id AS sender_id, sender.account_type AS sender_type,
    receiver.customer_id AS receiver_id, receiver.account_type AS receiver_type
FROM booked_payments
JOIN booked_accounts sender ON sender.account_id = origin_account_id
JOIN booked_accounts receiver ON receiver.account_id = destination_account_id
