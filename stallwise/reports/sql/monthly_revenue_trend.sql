SELECT month, CAST(coalesce(sum(price), 0) AS DECIMAL(28, 2)) AS revenue, count(DISTINCT order_id) AS orders
FROM delivered_sales
WHERE month IS NOT NULL
GROUP BY month
