-- The rows of `judged` with both hashes, taken before money is rounded to cents.
WITH spelt AS (
    SELECT *,
        [rtrim(rtrim(money::VARCHAR::DECIMAL(38, 6)::VARCHAR, '0'), '.')
         FOR money IN [amount, oldbalanceorg, newbalanceorig, oldbalancedest, newbalancedest]] AS sums,
        [step::VARCHAR, type, sums[1], nameorig, sums[2], sums[3], namedest, sums[4], sums[5],
         isfraud::VARCHAR, isflaggedfraud::VARCHAR] AS fields
    FROM judged
)
SELECT * EXCLUDE (sums, fields) REPLACE (
        try_cast(amount::VARCHAR AS DECIMAL(18, 2)) AS amount,
        try_cast(oldbalanceorg::VARCHAR AS DECIMAL(18, 2)) AS oldbalanceorg,
        try_cast(newbalanceorig::VARCHAR AS DECIMAL(18, 2)) AS newbalanceorig,
        try_cast(oldbalancedest::VARCHAR AS DECIMAL(18, 2)) AS oldbalancedest,
        try_cast(newbalancedest::VARCHAR AS DECIMAL(18, 2)) AS newbalancedest,
        try_cast(isfraud AS TINYINT) AS isfraud,
        try_cast(isflaggedfraud AS TINYINT) AS isflaggedfraud
    ),
    sha256(array_to_string(fields, '|')) AS source_hash,
    upper(sha256(array_to_string([coalesce(field, '') FOR field IN fields], '|'))) AS positional_hash
FROM spelt
