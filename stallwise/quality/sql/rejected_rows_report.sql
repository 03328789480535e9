WITH listings (table_name, id, source_row, content) AS (
    SELECT 'orders', order_id, source_row, [*COLUMNS(* EXCLUDE source_row)] FROM raw_orders
    UNION ALL SELECT 'customers', customer_id, source_row, [*COLUMNS(* EXCLUDE source_row)] FROM raw_customers
    UNION ALL SELECT 'products', product_id, source_row, [*COLUMNS(* EXCLUDE source_row)] FROM raw_products
    UNION ALL SELECT 'sellers', seller_id, source_row, [*COLUMNS(* EXCLUDE source_row)] FROM raw_sellers
    UNION ALL SELECT 'reviews', review_id, source_row, [*COLUMNS(* EXCLUDE source_row)] FROM raw_reviews
),
repeats AS (
    SELECT table_name, if(content = first_value(content) OVER copies, 'exact_repeat', 'conflicting_repeat') AS reason
    FROM listings
    WINDOW copies AS (PARTITION BY table_name, id ORDER BY source_row)
    QUALIFY row_number() OVER copies > 1
),
kinds AS (
    SELECT table_name, unnest(['exact_repeat', 'conflicting_repeat']) AS reason
    FROM (SELECT unnest(['orders', 'customers', 'products', 'sellers', 'reviews']) AS table_name)
)
SELECT table_name, reason, count(repeats.reason) AS rejected_rows
FROM kinds
LEFT JOIN repeats USING (table_name, reason)
GROUP BY table_name, reason
UNION ALL
SELECT 'items', 'null_order_id', count(*) FROM raw_order_items WHERE order_id IS NULL
UNION ALL
SELECT 'items', 'null_product_id', count(*) FROM raw_order_items WHERE order_id IS NOT NULL AND product_id IS NULL
UNION ALL
SELECT 'payments', 'null_order_id', count(*) FROM raw_payments WHERE order_id IS NULL
