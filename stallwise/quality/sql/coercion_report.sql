WITH typed (table_name, kind, column_names) AS (
    VALUES
        ('orders', 'time', [
            'order_purchase_timestamp', 'order_approved_at', 'order_delivered_carrier_date',
            'order_delivered_customer_date', 'order_estimated_delivery_date'
        ]),
        ('items', 'time', ['shipping_limit_date']),
        ('items', 'money', ['price', 'freight_value']),
        ('products', 'measure', ['product_weight_g', 'product_length_cm', 'product_height_cm', 'product_width_cm']),
        ('payments', 'whole', ['payment_installments']),
        ('payments', 'money', ['payment_value']),
        ('reviews', 'whole', ['review_score']),
        ('reviews', 'time', ['review_creation_date', 'review_answer_timestamp'])
),
cells AS (
    SELECT column_name, cell FROM raw_orders UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS('^order_')))
    UNION ALL
    SELECT column_name, cell FROM raw_order_items UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT column_name, cell FROM raw_products UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS('^product_')))
    UNION ALL
    SELECT column_name, cell FROM raw_payments UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT column_name, cell FROM raw_reviews UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS('^review_')))
),
trimmed AS (
    SELECT
        column_name,
        regexp_replace(cell, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS content,
        regexp_extract(content, '^\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):\d\d:\d\d)?$') AS moment,
        regexp_extract(content, '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') AS number
    FROM cells
)
SELECT table_name, column_name, total_rows, null_rows, total_rows - null_rows - valid_rows AS invalid_rows, valid_rows
FROM (
    SELECT
        table_name,
        column_name,
        count(trimmed.column_name) AS total_rows,
        total_rows - count(content) AS null_rows,
        count(*) FILTER (
            CASE kind
                WHEN 'time' THEN TRY_CAST(moment AS TIMESTAMP) IS NOT NULL
                WHEN 'money' THEN TRY_CAST(number AS DECIMAL(18, 2)) IS NOT NULL
                WHEN 'measure' THEN isfinite(TRY_CAST(number AS DOUBLE))
                WHEN 'whole' THEN TRY_CAST(number AS DOUBLE) = TRY_CAST(TRY_CAST(number AS DOUBLE) AS INTEGER)
            END
        ) AS valid_rows
    FROM (SELECT table_name, kind, unnest(column_names) AS column_name FROM typed)
    LEFT JOIN trimmed USING (column_name)
    GROUP BY table_name, column_name
)
