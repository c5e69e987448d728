-- What each month's deliveries add to each table of the star schema.
WITH deliveries AS (SELECT *, strftime(received_at, '%Y-%m-01') AS load_month FROM {{ judged_deliveries }}), names AS (
    SELECT unnest([nameorig, namedest]) AS name,
        upper(sha256(name)[:16]) AS digits,
        load_month
    FROM deliveries WHERE reject_reason IS NULL
), additions(table_name, load_month) AS (
    SELECT 'dim_customer', min(load_month) FROM names
    WHERE name NOT IN (SELECT external_party_ref FROM booked_customers)
        AND 'CU_' || digits NOT IN (SELECT customer_id FROM booked_customers)
    GROUP BY name
    UNION ALL
    SELECT 'dim_account', min(load_month) FROM names
    WHERE name NOT IN (SELECT account_number FROM booked_accounts)
        AND 'AC_' || digits NOT IN (SELECT account_id FROM booked_accounts)
    GROUP BY name
    UNION ALL
    SELECT 'fact_transaction', min(load_month) FROM deliveries ANTI JOIN booked_payments USING (source_hash)
    WHERE reject_reason IS NULL
    GROUP BY source_hash
), loads AS (
    SELECT load_month,
        unnest(['dim_customer', 'dim_account', 'fact_transaction']) AS table_name,
        unnest([(SELECT count(*) FROM booked_customers), (SELECT count(*) FROM booked_accounts),
                (SELECT count(*) FROM booked_payments)]) AS booked
    FROM (SELECT DISTINCT load_month FROM deliveries)
)
SELECT load_month, table_name, count(additions.table_name) AS rows_added,
    (booked + sum(rows_added) OVER (PARTITION BY table_name ORDER BY load_month))::BIGINT AS rows_after
FROM loads LEFT JOIN additions USING (load_month, table_name)
GROUP BY load_month, table_name, booked
