-- The rejects table without its surrogate key.
WITH judged AS {{ validate_payments }}
SELECT * EXCLUDE (positional_hash) FROM {{ hashed_in_cents }} WHERE reject_reason IS NOT NULL
