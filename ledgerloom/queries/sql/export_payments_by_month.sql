-- What the monthly export holds.
SELECT * EXCLUDE (transaction_sk, created_at),
    DATE '2020-01-01' + step AS txn_date, strftime(txn_date, '%Y-%m-01') AS month_start
FROM booked_payments
