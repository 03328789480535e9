SELECT
    review_id,
    order_id,
    review_score,
    if(order_delivered_customer_date <= order_estimated_delivery_date, 'On Time', 'Late') AS delivery_type
FROM clean_reviews
JOIN clean_orders USING (order_id)
WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL
