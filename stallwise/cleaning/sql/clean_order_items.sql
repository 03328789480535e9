SELECT
    order_id,
    order_item_id,
    product_id,
    seller_id,
    TRY_CAST(
        regexp_extract(shipping_limit_date, '^\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):\d\d:\d\d)?$') AS TIMESTAMP
    ) AS shipping_limit_date,
    TRY_CAST(
        regexp_extract(COLUMNS('price|freight_value'), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') AS DECIMAL(18, 2)
    )
FROM (
    SELECT
        COLUMNS('_id$'),
        regexp_replace(COLUMNS('date|price|value'), '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')
    FROM raw_order_items
    WHERE order_id IS NOT NULL AND product_id IS NOT NULL
)
