WITH seller_orders AS (
    SELECT seller_id, order_id, sum(price) AS revenue FROM delivered_sales GROUP BY seller_id, order_id
),
deliveries AS (
    SELECT
        seller_id,
        sum(revenue) AS revenue,
        count(*) AS orders,
        avg(delivery_days) AS avg_delivery_days,
        avg(100 * CAST(delay_days > 0 AS INTEGER)) AS late_pct
    FROM seller_orders
    JOIN delivery_durations USING (order_id)
    GROUP BY seller_id
),
scores AS (
    SELECT seller_id, avg(review_score) AS avg_review_score
    FROM seller_orders
    JOIN clean_reviews USING (order_id)
    GROUP BY seller_id
)
SELECT
    seller_id,
    seller_state,
    CAST(coalesce(revenue, 0) AS DECIMAL(28, 2)) AS revenue,
    coalesce(orders, 0) AS orders,
    avg_review_score,
    avg_delivery_days,
    late_pct
FROM clean_sellers
LEFT JOIN deliveries USING (seller_id)
LEFT JOIN scores USING (seller_id)
WHERE seller_id IS NOT NULL
