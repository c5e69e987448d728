-- Both sides of each of the feed's payments.
SELECT *,
    unnest([nameorig, namedest]) AS name,
    unnest(['OUT', 'IN']) AS direction,
    unnest([-amount, amount]) AS flow,
    'CU_' || upper(sha256(name)[:16]) AS derived_id, DATE '2020-01-01' + step AS txn_date
FROM {{ stream_stage_payments }}
