SELECT
    month,
    revenue,
    lag(revenue) OVER (ORDER BY month) AS prev_revenue,
    100 * CAST(revenue - prev_revenue AS DOUBLE) / nullif(prev_revenue, 0) AS growth_pct
FROM monthly_revenue_trend
