-- Each merchant's largest payer, and how few payers bring 80% of its income.
WITH payers AS (
    SELECT account_id, origin_account_id AS payer_id, sum(amount) AS paid,
        row_number() OVER downwards AS place,
        sum(paid) OVER downwards AS so_far,
        sum(paid) OVER (PARTITION BY account_id) AS total
    FROM booked_payments JOIN booked_accounts ON account_id = destination_account_id
    WHERE account_type = 'MERCHANT' AND amount > 0
    GROUP BY account_id, payer_id
    WINDOW downwards AS (PARTITION BY account_id ORDER BY paid DESC, payer_id)
)
SELECT account_id,
    count(*) AS payers,
    sum(paid)::DECIMAL(28, 2) AS received_value,
    arg_min(payer_id, place) AS top_payer_id,
    {{ ratio(max(paid); sum(paid); 9; 6) }} AS top_payer_share,
    min(place) FILTER (5 * so_far >= 4 * total) AS payers_for_80
FROM payers
GROUP BY account_id
