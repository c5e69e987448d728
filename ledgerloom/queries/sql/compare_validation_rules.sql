-- Every raw row's strict outcome against its lenient one.
WITH delivered AS (SELECT * RENAME (reject_reason AS strict_reason) FROM {{ strictly_judged }})
SELECT coalesce(strict_reason, 'ACCEPTED') AS strict_outcome,
    coalesce(reject_reason, 'ACCEPTED') AS lenient_outcome,
    count(*) AS raw_rows, count(*) FILTER (isfraud = 1) AS fraud_rows
FROM {{ leniently_judged }}
GROUP BY ALL
