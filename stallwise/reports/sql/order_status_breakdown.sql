SELECT order_status, count(*) AS orders, 100 * count(*) / (SELECT count(*) FROM clean_orders) AS percentage
FROM clean_orders
GROUP BY order_status
