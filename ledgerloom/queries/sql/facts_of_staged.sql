-- The `staged` payments as facts, without surrogate key and load time.
SELECT * EXCLUDE (type, nameorig, namedest), type AS transaction_type,
    'AC_' || upper(sha256(nameorig)[:16]) AS origin_account_id,
    'AC_' || upper(sha256(namedest)[:16]) AS destination_account_id
FROM staged
