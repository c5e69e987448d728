-- Every delivery with its verdict, its hashes and the first delivery of the same payment.
WITH payments_raw AS (FROM payment_feed), judged AS (
    SELECT *, first(delivery_id) OVER (
        PARTITION BY struct_pack(*COLUMNS(* EXCLUDE (delivery_id, received_at))) ORDER BY received_at, delivery_id
    ) AS first_delivery_id
    FROM {{ strictly_judged }}
)
FROM {{ hashed_in_cents }}
