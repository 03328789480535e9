SELECT total_revenue, total_orders, avg_order_value, avg_review_score
FROM business_summary
