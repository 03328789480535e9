SELECT
    customer_id,
    max(order_purchase_timestamp) AS last_purchase_date,
    CAST(date_sub('day', last_purchase_date, max(latest_purchase)) AS INTEGER) AS days_since_purchase,
    CASE WHEN days_since_purchase > 180 THEN 1 ELSE 0 END AS churned
FROM (SELECT *, max(order_purchase_timestamp) OVER () AS latest_purchase FROM clean_orders)
WHERE customer_id IS NOT NULL
GROUP BY customer_id
