-- The `records`, each a list of eleven `fields`, as typed payments.
WITH parsed AS (
    SELECT *,
        [if(regexp_full_match(field, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            AND isfinite(try_cast(field AS DOUBLE)),
            try_cast(field AS DOUBLE), NULL) FOR field IN fields] AS numbers,
        [if(number = floor(number), try_cast(number AS BIGINT), NULL) FOR number IN numbers] AS wholes
    FROM records
)
SELECT file_id,
    try_cast(wholes[1] AS INTEGER) AS step,
    fields[2] AS type,
    numbers[3] AS amount,
    fields[4] AS nameorig, numbers[5] AS oldbalanceorg, numbers[6] AS newbalanceorig,
    fields[7] AS namedest, numbers[8] AS oldbalancedest, numbers[9] AS newbalancedest,
    wholes[10] AS isfraud, wholes[11] AS isflaggedfraud
FROM parsed
