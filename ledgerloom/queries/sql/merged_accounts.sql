-- The booked accounts and those that the feed adds, without load time.
WITH staged AS {{ stream_stage_payments }}
SELECT * EXCLUDE (created_at) FROM booked_accounts
UNION ALL BY NAME
FROM {{ accounts_of_staged }}
WHERE account_id NOT IN (SELECT account_id FROM booked_accounts)
    AND account_number NOT IN (SELECT account_number FROM booked_accounts)
