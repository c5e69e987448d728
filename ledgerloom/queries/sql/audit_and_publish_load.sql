-- The rows that the feed would add, each with the first reason to hold it back.
WITH staged AS {{ stream_stage_payments }}, customers AS (
    SELECT *,
        CASE
            WHEN length(external_party_ref) > 64 THEN 'TOO_LONG'
            WHEN customer_id IN (SELECT customer_id FROM booked_customers)
                OR count(*) OVER (PARTITION BY customer_id) > 1 THEN 'KEY_TAKEN'
            ELSE 'PUBLISHED'
        END AS outcome
    FROM {{ customers_of_staged }}
    WHERE external_party_ref NOT IN (SELECT external_party_ref FROM booked_customers)
), holders AS (
    SELECT customer_id FROM booked_customers UNION SELECT customer_id FROM customers WHERE outcome = 'PUBLISHED'
), accounts AS (
    SELECT *,
        CASE
            WHEN length(account_number) > 64 THEN 'TOO_LONG'
            WHEN account_id IN (SELECT account_id FROM booked_accounts)
                OR count(*) OVER (PARTITION BY account_id) > 1 THEN 'KEY_TAKEN'
            WHEN customer_id NOT IN (FROM holders) THEN 'MISSING_PARENT'
            ELSE 'PUBLISHED'
        END AS outcome
    FROM {{ accounts_of_staged }}
    WHERE account_number NOT IN (SELECT account_number FROM booked_accounts)
), open_accounts AS (
    SELECT account_id FROM booked_accounts UNION SELECT account_id FROM accounts WHERE outcome = 'PUBLISHED'
)
SELECT 'dim_customer' AS table_name, external_party_ref AS source_key, outcome FROM customers
UNION ALL
SELECT 'dim_account', account_number, outcome FROM accounts
UNION ALL
SELECT DISTINCT 'fact_transaction', source_hash,
    CASE
        WHEN origin_account_id IN (FROM open_accounts) AND destination_account_id IN (FROM open_accounts)
            THEN 'PUBLISHED'
        ELSE 'MISSING_PARENT'
    END
FROM {{ added_payments }}
