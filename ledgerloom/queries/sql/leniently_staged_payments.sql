-- What the lenient rules accept, with the positional hash as source hash.
WITH judged AS {{ validate_lenient }}
SELECT * EXCLUDE (reject_reason, positional_hash) REPLACE (positional_hash AS source_hash)
FROM {{ hashed_in_cents }}
WHERE reject_reason IS NULL
