-- The distinct normalised payments with their strict verdict.
SELECT DISTINCT * FROM {{ strictly_judged }}
