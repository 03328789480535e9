SELECT
    order_id,
    payment_sequential,
    payment_type,
    CASE
        WHEN TRY_CAST(payment_installments AS DOUBLE) % 1 = 0
        THEN TRY_CAST(TRY_CAST(payment_installments AS DOUBLE) AS INTEGER)
    END AS payment_installments,
    TRY_CAST(payment_value AS DECIMAL(18, 2)) AS payment_value
FROM (
    SELECT
        order_id,
        payment_sequential,
        payment_type,
        regexp_extract(
            COLUMNS('installments|value'),
            '^[\t-\r\x85\pZ]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[\t-\r\x85\pZ]*$',
            1
        )
    FROM raw_payments
    WHERE order_id IS NOT NULL
)
