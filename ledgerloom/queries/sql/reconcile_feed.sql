-- The outcome of every delivery.
SELECT delivery_id, source_hash, reject_reason, first_delivery_id,
    CASE WHEN reject_reason IS NOT NULL THEN 'REJECTED' WHEN matching_sk IS NOT NULL THEN 'ALREADY_BOOKED'
         WHEN first_delivery_id = delivery_id THEN 'NEW' ELSE 'REPEAT' END AS outcome,
    if(outcome = 'ALREADY_BOOKED', matching_sk, NULL) AS booked_sk
FROM {{ judged_deliveries }}
LEFT JOIN (SELECT source_hash, min(transaction_sk) AS matching_sk FROM booked_payments GROUP BY ALL) USING (source_hash)
