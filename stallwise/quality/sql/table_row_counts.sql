SELECT 'orders' AS table_name, count(*) AS row_count FROM clean_orders
UNION ALL SELECT 'items', count(*) FROM clean_order_items
UNION ALL SELECT 'customers', count(*) FROM clean_customers
UNION ALL SELECT 'products', count(*) FROM clean_products
UNION ALL SELECT 'sellers', count(*) FROM clean_sellers
UNION ALL SELECT 'payments', count(*) FROM clean_payments
UNION ALL SELECT 'reviews', count(*) FROM clean_reviews
