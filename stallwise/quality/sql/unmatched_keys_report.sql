WITH links (from_table, to_table, key_name) AS (
    VALUES
        ('orders', 'customers', 'customer'), ('items', 'products', 'product'), ('items', 'sellers', 'seller'),
        ('items', 'orders', 'order'), ('payments', 'orders', 'order'), ('reviews', 'orders', 'order'),
        ('orders', 'items', 'order'), ('orders', 'payments', 'order'), ('orders', 'reviews', 'order')
),
ids (table_name, key_name, id) AS (
    SELECT 'orders', 'customer', customer_id FROM clean_orders
    UNION ALL SELECT 'customers', 'customer', customer_id FROM clean_customers
    UNION ALL SELECT 'items', 'product', product_id FROM clean_order_items
    UNION ALL SELECT 'products', 'product', product_id FROM clean_products
    UNION ALL SELECT 'items', 'seller', seller_id FROM clean_order_items
    UNION ALL SELECT 'sellers', 'seller', seller_id FROM clean_sellers
    UNION ALL SELECT 'orders', 'order', order_id FROM clean_orders
    UNION ALL SELECT 'items', 'order', order_id FROM clean_order_items
    UNION ALL SELECT 'payments', 'order', order_id FROM clean_payments
    UNION ALL SELECT 'reviews', 'order', order_id FROM clean_reviews
)
SELECT
    from_table,
    to_table,
    count(own.table_name) AS total_rows,
    total_rows - count(own.id) AS null_key_rows,
    count(own.id) FILTER (partner.id IS NULL) AS unmatched_rows,
    count(DISTINCT own.id) FILTER (partner.id IS NULL) AS unmatched_keys
FROM links
LEFT JOIN ids own ON own.table_name = from_table AND own.key_name = links.key_name
LEFT JOIN (SELECT DISTINCT * FROM ids) partner
    ON partner.table_name = to_table AND partner.key_name = links.key_name AND partner.id = own.id
GROUP BY from_table, to_table
