-- The `features` with the default scores.
SELECT *, r_score + f_score + m_score AS rfm_score_total
FROM (
    SELECT *,
        6 - (ntile(5) OVER (ORDER BY recency_days, customer_id))::INTEGER AS r_score,
        (ntile(5) OVER (ORDER BY frequency DESC, customer_id))::INTEGER AS f_score,
        (ntile(5) OVER (ORDER BY monetary DESC, customer_id))::INTEGER AS m_score
    FROM features
)
