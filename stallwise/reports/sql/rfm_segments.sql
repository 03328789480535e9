WITH dated AS (
    SELECT * FROM delivered_sales WHERE customer_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL
),
measured AS (
    SELECT
        customer_id,
        CAST(
            date_sub('day', max(order_purchase_timestamp), (SELECT max(order_purchase_timestamp) FROM dated)) AS INTEGER
        ) AS recency,
        count(DISTINCT order_id) AS frequency,
        CAST(coalesce(sum(price), 0) AS DECIMAL(28, 2)) AS monetary
    FROM dated
    GROUP BY customer_id
)
SELECT
    *,
    CAST(ntile(5) OVER (ORDER BY recency DESC, customer_id) AS INTEGER) AS r,
    CAST(ntile(5) OVER (ORDER BY frequency, customer_id) AS INTEGER) AS f,
    CAST(ntile(5) OVER (ORDER BY monetary, customer_id) AS INTEGER) AS m,
    CASE
        WHEN r + f + m >= 13 THEN 'Champion'
        WHEN r + f + m >= 10 THEN 'Loyal'
        WHEN r + f + m >= 7 THEN 'Potential'
        ELSE 'At Risk'
    END AS segment
FROM measured
