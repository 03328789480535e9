SELECT order_id, payment_group, payment_rows, cents
FROM (SELECT order_id, CAST(100 * sum(price) AS HUGEINT) AS cents FROM delivered_sales GROUP BY order_id)
JOIN (
    SELECT
        order_id,
        if(bool_or(payment_installments > 1), 'Installment', 'Single Payment') AS payment_group,
        count(*) AS payment_rows
    FROM clean_payments
    GROUP BY order_id
) USING (order_id)
