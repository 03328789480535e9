WITH takings AS (
    SELECT CAST(order_purchase_timestamp AS DATE) AS day, sum(price) AS revenue FROM delivered_sales GROUP BY day
),
calendar AS (
    SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM takings
)
SELECT
    day,
    CAST(coalesce(revenue, 0) AS DECIMAL(28, 2)) AS revenue,
    CAST(row_number() OVER (ORDER BY day) - 1 AS INTEGER) AS day_index,
    CAST(isodow(day) - 1 AS INTEGER) AS day_of_week,
    CAST(month(day) AS INTEGER) AS month,
    CAST(quarter(day) AS INTEGER) AS quarter
FROM calendar
LEFT JOIN takings USING (day)
