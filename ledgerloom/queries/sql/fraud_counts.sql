-- Payments by fraud label.
SELECT isfraud,
    CASE isfraud WHEN 0 THEN 'Non-Fraud' WHEN 1 THEN 'Fraud' END AS fraud_label,
    count(*) AS txn_count
FROM booked_payments
GROUP BY ALL
ORDER BY isfraud
