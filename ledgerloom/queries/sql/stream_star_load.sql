-- The added payments with the holders of their accounts.
WITH accounts AS {{ merged_accounts }}
SELECT source_hash, step, transaction_type, amount, origin_account_id, destination_account_id,
    sender.customer_id AS origin_customer_id,
    receiver.customer_id AS destination_customer_id
FROM {{ added_payments }}
LEFT JOIN accounts sender ON sender.account_id = origin_account_id
LEFT JOIN accounts receiver ON receiver.account_id = destination_account_id
