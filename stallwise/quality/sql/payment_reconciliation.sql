SELECT
    order_id,
    billed,
    paid,
    CAST(paid - billed AS DECIMAL(28, 2)) AS difference,
    CASE
        WHEN billed IS NULL THEN 'no_items'
        WHEN paid IS NULL THEN 'no_payments'
        WHEN paid = billed THEN 'matched'
        WHEN paid > billed THEN 'overpaid'
        ELSE 'underpaid'
    END AS outcome
FROM clean_orders
LEFT JOIN (
    SELECT order_id, CAST(coalesce(sum(price), 0) + coalesce(sum(freight_value), 0) AS DECIMAL(28, 2)) AS billed
    FROM clean_order_items
    GROUP BY order_id
) USING (order_id)
LEFT JOIN (
    SELECT order_id, CAST(coalesce(sum(payment_value), 0) AS DECIMAL(28, 2)) AS paid
    FROM clean_payments
    GROUP BY order_id
) USING (order_id)
WHERE order_id IS NOT NULL
