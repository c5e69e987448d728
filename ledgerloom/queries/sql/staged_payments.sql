-- The staging table without its surrogate key.
WITH judged AS {{ validate_payments }}
SELECT * EXCLUDE (reject_reason, positional_hash) FROM {{ hashed_in_cents }} WHERE reject_reason IS NULL
