-- The runs of month ends over which a customer keeps its segment and its risk band.
WITH scored AS (
    SELECT *,
        6 - ntile(5) OVER (PARTITION BY as_of_date ORDER BY recency_days, customer_id) AS r_score,
        ntile(5) OVER (PARTITION BY as_of_date ORDER BY frequency DESC, customer_id) AS f_score,
        ntile(5) OVER (PARTITION BY as_of_date ORDER BY monetary DESC, customer_id) AS m_score,
        r_score + f_score + m_score AS rfm_score_total
    FROM {{ backfill_monthly_features }}
), changes AS (
    FROM {{ segments_of_scored }}
    WINDOW months AS (PARTITION BY customer_id ORDER BY as_of_date)
    QUALIFY segment_label IS DISTINCT FROM lag(segment_label) OVER months
        OR risk_band IS DISTINCT FROM lag(risk_band) OVER months
)
SELECT customer_id, (row_number() OVER versions)::INTEGER AS version_no, segment_label, risk_band,
    as_of_date AS valid_from, lead(as_of_date) OVER versions AS valid_to, valid_to IS NULL AS is_current
FROM changes
WINDOW versions AS (PARTITION BY customer_id ORDER BY as_of_date)
