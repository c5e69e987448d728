-- The `features` with scores by quantiles of their rank.
SELECT * EXCLUDE (gaps), r_score + f_score + m_score AS rfm_score_total
FROM (
    SELECT *, greatest(1, count(*) OVER () - 1) AS gaps,
        6 - greatest(1, ceil(5 * (row_number() OVER (ORDER BY recency_days, customer_id) - 1) / gaps))::INTEGER
            AS r_score,
        greatest(1, ceil(5 * (row_number() OVER (ORDER BY frequency, customer_id) - 1) / gaps))::INTEGER AS f_score,
        greatest(1, ceil(5 * (row_number() OVER (ORDER BY monetary, customer_id) - 1) / gaps))::INTEGER AS m_score
    FROM features
)
