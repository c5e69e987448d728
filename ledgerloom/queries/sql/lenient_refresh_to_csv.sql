-- The segment mart of the delivered files, the lenient way.
WITH payments_raw AS {{ read_csv_by_header }},
staged AS {{ leniently_staged_payments }},
booked_payments AS {{ facts_of_staged }},
booked_accounts AS {{ accounts_of_staged }},
basis AS {{ high_value_thresholds }},
legs AS (
    SELECT *, (SELECT as_of_date FROM basis) AS as_of_date, (SELECT quantile_threshold FROM basis) AS threshold
    FROM {{ customer_activity }}
),
features AS {{ features_of_legs }},
scored AS {{ quantile_scored }}
FROM {{ segments_of_scored }}
