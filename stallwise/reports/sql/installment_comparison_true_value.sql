SELECT
    payment_group,
    count(order_id) AS total_orders,
    CAST(round(avg(cents)) / 100 AS DECIMAL(28, 2)) AS avg_order_value,
    CAST(min(cents) / 100 AS DECIMAL(28, 2)) AS min_order_value,
    CAST(max(cents) / 100 AS DECIMAL(28, 2)) AS max_order_value,
    CAST(round(stddev_samp(cents)) / 100 AS DECIMAL(28, 2)) AS std_dev
FROM paid_orders
GROUP BY payment_group
