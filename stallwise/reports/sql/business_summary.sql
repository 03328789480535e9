SELECT
    CAST(coalesce(sum(price), 0) AS DECIMAL(28, 2)) AS total_revenue,
    count(DISTINCT order_id) AS total_orders,
    count(DISTINCT customer_id) AS total_customers,
    CAST(total_revenue AS DOUBLE) / nullif(total_orders, 0) AS avg_order_value,
    (SELECT avg(review_score) FROM clean_reviews) AS avg_review_score,
    (SELECT avg(CASE WHEN delay_days > 0 THEN 100 ELSE 0 END) FROM delivery_durations) AS late_pct
FROM delivered_sales
