SELECT
    grouping(month) = 0 AS by_month,
    grouping(customer_state) = 0 AS by_state,
    grouping(product_category_name) = 0 AS by_category,
    month,
    customer_state,
    product_category_name AS category,
    CAST(coalesce(sum(price), 0) AS DECIMAL(28, 2)) AS revenue,
    count(DISTINCT order_id) AS orders,
    count(DISTINCT customer_id) AS customers
FROM delivered_sales
LEFT JOIN clean_customers USING (customer_id)
LEFT JOIN clean_products USING (product_id)
GROUP BY CUBE (month, customer_state, product_category_name)
HAVING count(*) > 0
