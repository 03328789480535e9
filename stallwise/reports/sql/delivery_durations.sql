SELECT
    order_id,
    CAST(floor(epoch(order_delivered_customer_date - order_purchase_timestamp) / 86400) AS INTEGER) AS delivery_days,
    CAST(floor(epoch(order_delivered_customer_date - order_estimated_delivery_date) / 86400) AS INTEGER) AS delay_days
FROM clean_orders
WHERE order_status = 'delivered'
