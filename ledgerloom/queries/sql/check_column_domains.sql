-- Violations of each rule on the raw columns.
WITH cells AS (
    FROM (SELECT COLUMNS(*)::VARCHAR FROM payments_raw) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
), verdicts AS (
    SELECT column_name, 'not_null' AS rule_name, cell IS NULL AS broken FROM cells
    UNION ALL
    SELECT column_name, 'allowed_values', cell NOT IN ('PAYMENT', 'TRANSFER', 'CASH_OUT', 'DEBIT', 'CASH_IN')
    FROM cells WHERE column_name = 'type'
    UNION ALL
    SELECT column_name, 'max_length', length(cell) > if(column_name = 'type', 20, 64)
    FROM cells WHERE column_name IN ('type', 'nameorig', 'namedest')
    UNION ALL
    SELECT column_name, 'in_range', NOT abs(try_cast(cell AS DOUBLE)) < 1e16
    FROM cells WHERE column_name = 'amount' OR column_name LIKE '%balance%'
    UNION ALL
    SELECT column_name, 'in_range', try_cast(cell AS BIGINT) NOT BETWEEN -128 AND 127
    FROM cells WHERE column_name LIKE '%fraud'
)
SELECT column_name, rule_name,
    count(*) FILTER (broken) AS violations,
    count(*) AS rows_checked
FROM verdicts GROUP BY ALL
