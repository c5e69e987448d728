-- A customer for every name among the `staged` payments, without audit columns.
SELECT customer_id,
    account_number AS external_party_ref,
    CASE
        WHEN account_number LIKE 'C%' THEN 'RETAIL'
        WHEN account_number LIKE 'M%' THEN 'MERCHANT'
        ELSE 'UNKNOWN'
    END AS customer_type
FROM {{ accounts_of_staged }}
