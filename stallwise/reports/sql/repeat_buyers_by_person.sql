WITH persons AS (
    SELECT count(DISTINCT order_id) AS orders, count(DISTINCT customer_id) AS accounts
    FROM clean_orders
    JOIN clean_customers USING (customer_id)
    WHERE order_status = 'delivered' AND order_id IS NOT NULL AND customer_unique_id IS NOT NULL
    GROUP BY customer_unique_id
)
SELECT
    CASE WHEN orders = 1 THEN 'One-Time' WHEN orders IN (2, 3) THEN 'Occasional' ELSE 'Loyal' END AS customer_type,
    count(*) AS person_count,
    CAST(sum(accounts) AS BIGINT) AS account_count,
    CAST(round(1000 * count(*) / (SELECT count(*) FROM persons)) / 10 AS DECIMAL(4, 1)) AS percentage
FROM persons
GROUP BY customer_type
