-- The accounts that fraudulent payments connect, by transitive closure.
WITH RECURSIVE frauds AS (FROM booked_payments WHERE isfraud = 1), links AS (
    SELECT unnest([origin_account_id, destination_account_id]) AS one,
        unnest([destination_account_id, origin_account_id]) AS other
    FROM frauds
), reachable(account_id, member) AS (
    SELECT one, one FROM links
    UNION
    SELECT other, member FROM reachable JOIN links ON one = account_id WHERE member < other
), members AS (
    SELECT account_id,
        min(member) AS ring_id,
        count(*) OVER (PARTITION BY ring_id) AS ring_accounts
    FROM reachable GROUP BY account_id
), rings AS (
    SELECT ring_id, count(*) AS ring_payments, sum(amount)::DECIMAL(28, 2) AS ring_value
    FROM frauds JOIN members ON account_id = destination_account_id
    GROUP BY ALL
)
FROM members JOIN rings USING (ring_id)
