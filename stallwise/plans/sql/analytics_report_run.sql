SELECT 'order_funnel' AS report, count(*) AS row_count FROM order_funnel
UNION ALL SELECT 'customer_lifetime_value', count(*) FROM customer_lifetime_value
UNION ALL SELECT 'installment_comparison', count(*) FROM installment_comparison
UNION ALL SELECT 'repeat_customer_mix', count(*) FROM repeat_customer_mix
UNION ALL SELECT 'late_delivery_review_impact', count(*) FROM late_delivery_review_impact
UNION ALL SELECT 'cumulative_revenue', count(*) FROM cumulative_revenue
