WITH purchases AS (
    SELECT
        customer_id,
        order_purchase_timestamp AS bought,
        min(order_purchase_timestamp) OVER (PARTITION BY customer_id) AS first_bought,
        strftime(first_bought, '%Y-%m') AS cohort_month
    FROM clean_orders
    WHERE order_status = 'delivered' AND customer_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL
),
cohorts AS (
    SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM purchases GROUP BY cohort_month
)
SELECT
    cohort_month,
    CAST(date_diff('month', first_bought, bought) AS INTEGER) AS month_offset,
    count(DISTINCT customer_id) AS customers,
    cohort_size,
    100 * customers / cohort_size AS retention_pct
FROM purchases
JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, month_offset, cohort_size
