-- The bars of the nine bar charts.
WITH segments AS {{ segment_summary }}, bars AS (
    SELECT 'amount' AS chart, bin_no AS bar_no, lower_edge, upper_edge, row_count FROM {{ amount_histogram }}
    UNION ALL BY NAME
    SELECT metric AS chart, bin_no AS bar_no, lower_edge, upper_edge, customers AS row_count
    FROM {{ customer_histograms }}
    UNION ALL BY NAME
    SELECT 'fraud' AS chart, row_number() OVER (ORDER BY isfraud) AS bar_no,
        fraud_label AS label, txn_count AS row_count
    FROM {{ fraud_counts }}
    UNION ALL BY NAME
    SELECT 'type' AS chart, row_number() OVER (ORDER BY txn_count DESC, transaction_type) AS bar_no,
        transaction_type AS label, txn_count AS row_count
    FROM {{ type_counts }}
    UNION ALL BY NAME
    SELECT 'segment' AS chart, row_number() OVER (ORDER BY customers DESC, segment_label) AS bar_no,
        segment_label AS label, customers AS row_count
    FROM segments
    UNION ALL BY NAME
    SELECT 'risk_band' AS chart, row_number() OVER (ORDER BY customers DESC, risk_band) AS bar_no,
        risk_band AS label, customers AS row_count
    FROM {{ risk_band_summary }}
    UNION ALL BY NAME
    SELECT 'revenue' AS chart, row_number() OVER (ORDER BY monetary DESC, segment_label) AS bar_no,
        segment_label AS label, customers AS row_count, monetary, revenue_pct
    FROM segments
)
SELECT chart, bar_no::INTEGER AS bar_no, label, lower_edge, upper_edge, row_count, monetary, revenue_pct
FROM bars
