-- The payments that are distinct as delivered, with their lenient verdict.
WITH delivered AS (SELECT DISTINCT * FROM {{ finite_payments }})
FROM {{ leniently_judged }}
