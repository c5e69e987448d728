-- The repeats among the raw payments.
SELECT duplicate_groups, duplicate_rows FROM {{ profile_raw_payments }}
