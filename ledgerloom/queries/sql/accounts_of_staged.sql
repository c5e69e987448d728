-- An account for every name among the `staged` payments, without load time.
SELECT 'AC_' || upper(sha256(name)[:16]) AS account_id, name AS account_number,
    'CU_' || upper(sha256(name)[:16]) AS customer_id,
    CASE WHEN name LIKE 'C%' THEN 'CUSTOMER' WHEN name LIKE 'M%' THEN 'MERCHANT' ELSE 'UNKNOWN' END AS account_type,
    'ACTIVE' AS account_status, min(step) AS open_step
FROM (SELECT unnest([nameorig, namedest]) AS name, step FROM staged)
GROUP BY name
