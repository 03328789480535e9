-- Edges are kept in hundredths of a day, in which all fifty are whole numbers.
WITH span AS (
    SELECT
        if(min(delivery_days) = max(delivery_days), 50, 0) AS margin,
        100 * min(delivery_days)::BIGINT - margin AS low,
        (100 * max(delivery_days)::BIGINT + margin - low) // 50 AS width
    FROM delivery_durations
    HAVING count(delivery_days) > 0
),
bins AS (
    SELECT bin, low + (bin - 1) * width AS lower_edge, low + bin * width AS upper_edge
    FROM (SELECT *, unnest(generate_series(1, 50)) AS bin FROM span)
)
SELECT
    CAST(bin AS INTEGER) AS bin,
    lower_edge / 100 AS lower_bound,
    upper_edge / 100 AS upper_bound,
    count(delivery_days) AS orders
FROM bins
LEFT JOIN delivery_durations
    ON 100 * delivery_days >= lower_edge AND 100 * delivery_days < upper_edge + if(bin = 50, 1, 0)
GROUP BY bin, lower_edge, upper_edge
