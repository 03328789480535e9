SELECT
    review_id,
    order_id,
    CASE
        WHEN regexp_full_match(review_score, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            AND TRY_CAST(review_score AS DOUBLE) % 1 = 0
        THEN TRY_CAST(TRY_CAST(review_score AS DOUBLE) AS INTEGER)
    END AS review_score,
    TRY_CAST(
        regexp_extract(COLUMNS('_(date|timestamp)$'), '^\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):\d\d:\d\d)?$') AS TIMESTAMP
    )
FROM (
    SELECT
        review_id,
        order_id,
        regexp_replace(COLUMNS('_(score|date|timestamp)$'), '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')
    FROM raw_reviews
    QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY source_row) = 1
)
