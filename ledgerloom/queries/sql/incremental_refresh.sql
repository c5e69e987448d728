-- Every customer's standing over the merged tables, beside its standing before.
WITH earlier AS {{ customer_segments }}, earlier_list AS {{ risk_watchlist }},
all_payments AS {{ merged_payments }}, all_accounts AS {{ merged_accounts }}, present AS (
    WITH booked_payments AS (FROM all_payments), booked_accounts AS (FROM all_accounts)
    SELECT mart.*, value_rank, risk_percentile
    FROM {{ customer_segments }} AS mart
    JOIN {{ pareto_ranking }} USING (customer_id)
    LEFT JOIN {{ risk_watchlist }} USING (customer_id)
)
SELECT present.customer_id, present.monetary, present.rfm_score_total, present.segment_label, present.risk_band,
    present.as_of_date, earlier.segment_label AS previous_segment, earlier.risk_band AS previous_band,
    value_rank, present.risk_percentile,
    CASE
        WHEN present.risk_percentile IS NOT NULL AND earlier_list.customer_id IS NOT NULL THEN 'KEPT'
        WHEN present.risk_percentile IS NOT NULL THEN 'ADDED'
        WHEN earlier_list.customer_id IS NOT NULL THEN 'REMOVED'
        ELSE 'NONE'
    END AS watchlist_change
FROM present
LEFT JOIN earlier ON earlier.customer_id = present.customer_id
LEFT JOIN earlier_list ON earlier_list.customer_id = present.customer_id
