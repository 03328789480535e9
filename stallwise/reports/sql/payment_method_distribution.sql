SELECT
    payment_type,
    count(*) AS payment_count,
    100 * count(*) / (SELECT count(payment_type) FROM clean_payments) AS percentage
FROM clean_payments
WHERE payment_type IS NOT NULL
GROUP BY payment_type
