-- Raw payments more than three population standard deviations from the mean amount.
SELECT step, type, nameorig, namedest, amount,
    (amount - avg(amount) OVER ()) / nullif(stddev_pop(amount) OVER (), 0) AS z_score
FROM {{ finite_payments }}
QUALIFY abs(z_score) > 3
