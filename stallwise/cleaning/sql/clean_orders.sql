SELECT
    order_id,
    customer_id,
    lower(order_status) AS order_status,
    TRY_CAST(
        regexp_extract(COLUMNS('_(timestamp|at|date)$'), '^\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):\d\d:\d\d)?$') AS TIMESTAMP
    )
FROM (
    SELECT
        order_id,
        customer_id,
        regexp_replace(COLUMNS('_(status|timestamp|at|date)$'), '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')
    FROM raw_orders
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY source_row) = 1
)
