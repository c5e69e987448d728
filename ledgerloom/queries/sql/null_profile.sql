-- The gaps of the raw payments.
SELECT COLUMNS('_nulls') FROM {{ profile_raw_payments }}
