-- The three largest counterparties of each watched customer.
WITH watched AS (SELECT customer_id FROM {{ risk_watchlist }}), sides AS (
    SELECT unnest([sender_id, receiver_id]) AS customer_id,
        unnest([receiver_id, sender_id]) AS counterparty_id,
        amount, isfraud
    FROM {{ held_payments }}
    WHERE sender_id <> receiver_id
)
SELECT customer_id,
    (row_number() OVER (PARTITION BY customer_id ORDER BY sum(amount) DESC, counterparty_id))::INTEGER
        AS counterparty_rank,
    counterparty_id, count(*) AS txn_count, sum(amount)::DECIMAL(28, 2) AS txn_value,
    count(*) FILTER (isfraud = 1) AS fraud_count,
    counterparty_id IN (FROM watched) AS counterparty_listed
FROM sides SEMI JOIN watched USING (customer_id)
GROUP BY customer_id, counterparty_id
QUALIFY counterparty_rank <= 3
