-- The facts that the feed adds to the booked payments.
WITH staged AS {{ stream_stage_payments }}
FROM {{ facts_of_staged }} ANTI JOIN booked_payments USING (source_hash)
