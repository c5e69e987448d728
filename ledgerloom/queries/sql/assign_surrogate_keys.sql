-- Gapless keys for the staged payments, after the booked ones.
SELECT source_hash, step,
    (SELECT coalesce(max(transaction_sk), 0) FROM booked_payments) + row_number() OVER (ORDER BY step, source_hash)
        AS transaction_sk
FROM {{ staged_payments }}
