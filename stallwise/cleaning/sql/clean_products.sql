WITH numbers AS (
    SELECT
        p.product_id,
        coalesce(t.product_category_name_english, p.product_category_name, 'unknown') AS product_category_name,
        p.source_row AS product_row,
        t.source_row AS translation_row,
        TRY_CAST(
            regexp_extract(
                COLUMNS('_(g|cm)$'), '^[\t-\r\x85\pZ]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[\t-\r\x85\pZ]*$', 1
            ) AS DOUBLE
        )
    FROM raw_products p
    LEFT JOIN raw_category_translation t ON p.product_category_name = t.product_category_name
),
candidates AS (
    SELECT COLUMNS('_(id|name|row)$'), CASE WHEN isfinite(COLUMNS('_(g|cm)$')) THEN COLUMNS('_(g|cm)$') END
    FROM numbers
)
SELECT
    product_id,
    product_category_name,
    coalesce(product_weight_g, median(product_weight_g) OVER ()) AS product_weight_g,
    coalesce(product_length_cm, median(product_length_cm) OVER ()) AS product_length_cm,
    coalesce(product_height_cm, median(product_height_cm) OVER ()) AS product_height_cm,
    coalesce(product_width_cm, median(product_width_cm) OVER ()) AS product_width_cm
FROM candidates
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY product_row, translation_row) = 1
