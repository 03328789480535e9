SELECT
    *,
    CAST(round(100 * total_spent / total_orders) / 100 AS DECIMAL(28, 2)) AS avg_order_value,
    CAST(ntile(4) OVER (ORDER BY total_spent DESC NULLS FIRST, customer_unique_id NULLS LAST) AS INTEGER)
        AS clv_quartile,
    ['High Value', 'Mid Value', 'Low Value', 'Churned Risk'][clv_quartile] AS clv_segment
FROM (
    SELECT
        customer_unique_id,
        count(DISTINCT order_id) AS total_orders,
        CAST(sum(price) AS DECIMAL(28, 2)) AS total_spent,
        CAST(date_sub('day', min(order_purchase_timestamp), max(order_purchase_timestamp)) AS INTEGER)
            AS customer_lifespan_days
    FROM delivered_sales
    JOIN clean_customers USING (customer_id)
    WHERE customer_unique_id IS NOT NULL
    GROUP BY customer_unique_id
)
