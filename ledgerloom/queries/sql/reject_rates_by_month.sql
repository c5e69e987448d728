-- Distinct and delivered rows by month and strict outcome.
SELECT coalesce(strftime(DATE '2020-01-01' + step, '%Y-%m-01'), 'UNKNOWN') AS month_start,
    coalesce(reject_reason, 'ACCEPTED') AS outcome,
    count(*) AS distinct_rows,
    sum(copies)::BIGINT AS raw_rows,
    {{ ratio(count(*); sum(count(*)) OVER (PARTITION BY month_start); 9; 6) }} AS month_share
FROM (SELECT *, count(*) AS copies FROM {{ strictly_judged }} GROUP BY ALL)
GROUP BY month_start, outcome
