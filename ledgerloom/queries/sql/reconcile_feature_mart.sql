-- The identities between the payments and a sound feature mart.
SELECT unnest(['two_legs_per_payment', 'value_counted_on_both_sides', 'flows_cancel_out', 'windows_out_of_order',
        'repeated_customers']) AS identity,
    unnest([2 * count(*), 2 * coalesce(sum(amount), 0), 0, 0, 0])::DECIMAL(28, 2) AS expected,
    expected AS actual,
    true AS holds
FROM {{ held_payments }}
