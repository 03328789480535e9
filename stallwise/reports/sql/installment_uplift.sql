WITH groups AS (
    SELECT
        if(payment_group = 'Installment', 1, -1) AS side,
        count(*) AS orders,
        avg(cents / 100) AS mean_value,
        var_samp(cents / 100) / count(*) AS variance_of_mean
    FROM paid_orders
    WHERE cents IS NOT NULL
    GROUP BY side
),
contrast AS (
    SELECT
        coalesce(max(orders) FILTER (side = 1), 0) AS installment_orders,
        coalesce(max(orders) FILTER (side = -1), 0) AS single_payment_orders,
        CASE WHEN count(*) = 2 THEN sum(side * mean_value) END AS uplift,
        CASE WHEN count(variance_of_mean) = 2 THEN 1.959963984540054 * sqrt(sum(variance_of_mean)) END AS margin
    FROM groups
)
SELECT
    * EXCLUDE margin, uplift - margin AS uplift_low, uplift + margin AS uplift_high, abs(uplift) > margin AS significant
FROM contrast
