SELECT
    order_id,
    order_item_id,
    customer_id,
    product_id,
    seller_id,
    order_purchase_timestamp,
    strftime(order_purchase_timestamp, '%Y-%m') AS month,
    price,
    freight_value
FROM clean_order_items
JOIN clean_orders USING (order_id)
WHERE order_status = 'delivered'
