-- The booked customers and those that the feed adds, without audit columns.
WITH staged AS {{ stream_stage_payments }}
SELECT * EXCLUDE (source_system, created_at) FROM booked_customers
UNION ALL BY NAME
FROM {{ customers_of_staged }}
WHERE customer_id NOT IN (SELECT customer_id FROM booked_customers)
    AND external_party_ref NOT IN (SELECT external_party_ref FROM booked_customers)
