-- Each month against the nearest earlier one.
WITH months AS (
    SELECT strftime(DATE '2020-01-01' + step, '%Y-%m-01') AS month_start,
        count(*) AS txn_count,
        sum(amount)::DECIMAL(28, 2) AS txn_value,
        sum(isfraud) AS frauds
    FROM booked_payments GROUP BY ALL
)
SELECT this.month_start, this.txn_count, this.txn_value,
    {{ ratio(this.txn_value; this.txn_count; 18; 2) }} AS avg_ticket_size,
    {{ ratio(this.frauds; this.txn_count; 9; 6) }} AS fraud_rate,
    {{ ratio(this.txn_count - earlier.txn_count; earlier.txn_count; 28; 6) }} AS mom_txn_count_growth,
    {{ ratio(this.txn_value - earlier.txn_value; earlier.txn_value; 28; 6) }} AS mom_txn_value_growth
FROM months this ASOF LEFT JOIN months earlier ON this.month_start > earlier.month_start
ORDER BY 1
