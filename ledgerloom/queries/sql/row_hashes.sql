-- Both fingerprints of every distinct normalised payment.
WITH judged AS {{ validate_payments }}
SELECT step, nameorig, namedest, source_hash, positional_hash FROM {{ hashed_in_cents }}
