SELECT
    customer_id,
    customer_unique_id,
    customer_zip_code_prefix,
    array_to_string(
        [
            CASE WHEN regexp_matches(run, '\pL') THEN upper(run[1]) || lower(run[2:]) ELSE run END
            FOR run IN regexp_extract_all(customer_city, '\pL+|\PL+|^$')
        ],
        ''
    ) AS customer_city,
    upper(customer_state) AS customer_state
FROM (
    SELECT
        COLUMNS('_(id|prefix)$'),
        regexp_replace(COLUMNS('_(city|state)$'), '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')
    FROM raw_customers
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY source_row) = 1
)
