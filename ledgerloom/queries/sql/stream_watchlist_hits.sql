-- Sides of the feed's payments that belong to a watched customer.
SELECT source_hash, direction, step, amount, customer_id, risk_band, composite_risk_score
FROM {{ feed_legs }} JOIN booked_accounts ON account_number = name JOIN {{ risk_watchlist }} USING (customer_id)
QUALIFY row_number() OVER (PARTITION BY source_hash, direction ORDER BY composite_risk_score DESC, customer_id) = 1
