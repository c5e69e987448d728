-- Sixty bins for each `metric` of `measures`, whose `value` is capped at its percentile `cap`. Units are 0.0001.
WITH placed AS (
    SELECT metric, (value * 100)::HUGEINT AS cents,
        abs(100 * (row_number() OVER (PARTITION BY metric ORDER BY value) - 1)
            - cap * (count(*) OVER (PARTITION BY metric) - 1)) AS distance
    FROM measures
), ends AS (
    SELECT metric,
        100 * min(cents) AS low,
        sum(cents * greatest(100 - distance, 0)) AS high
    FROM placed GROUP BY ALL
), bins AS (
    SELECT metric, unnest(range(1, 61))::INTEGER AS bin_no, high,
        if(low = high, low - 5000, low) AS start,
        if(low = high, 10000, high - low) AS span
    FROM ends
)
SELECT metric, bin_no,
    (60 * start + span * (bin_no - 1)) / 10000 / 60 AS lower_edge,
    (60 * start + span * bin_no) / 10000 / 60 AS upper_edge,
    count(*) FILTER (
        60 * (least(100 * cents, high) - start) >= span * (bin_no - 1)
        AND (60 * (least(100 * cents, high) - start) < span * bin_no OR bin_no = 60)
    ) AS row_count
FROM bins JOIN placed USING (metric)
GROUP BY metric, bin_no, start, span
