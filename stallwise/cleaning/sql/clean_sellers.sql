SELECT
    seller_id,
    seller_zip_code_prefix,
    array_to_string(
        [
            CASE WHEN regexp_matches(run, '\pL') THEN upper(run[1]) || lower(run[2:]) ELSE run END
            FOR run IN regexp_extract_all(seller_city, '\pL+|\PL+|^$')
        ],
        ''
    ) AS seller_city,
    upper(seller_state) AS seller_state
FROM (
    SELECT
        COLUMNS('_(id|prefix)$'),
        regexp_replace(COLUMNS('_(city|state)$'), '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')
    FROM raw_sellers
    QUALIFY row_number() OVER (PARTITION BY seller_id ORDER BY source_row) = 1
)
