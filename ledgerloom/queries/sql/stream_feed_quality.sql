-- Deliveries and their lateness by day of arrival and outcome.
SELECT received_at::DATE AS received_date,
    coalesce(reject_reason, 'ACCEPTED') AS outcome,
    count(*) AS deliveries,
    count(*) FILTER (delay > 0) AS late_deliveries, max(delay)::INTEGER AS max_delay_days
FROM (SELECT *, received_at::DATE - (DATE '2020-01-01' + step) AS delay FROM {{ judged_deliveries }})
GROUP BY ALL
