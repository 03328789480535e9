SELECT
    avg(delivery_days) AS avg_delivery_days,
    count(*) FILTER (delay_days <= 0) AS on_time,
    count(*) FILTER (delay_days > 0) AS late,
    100 * late / nullif(on_time + late, 0) AS late_pct
FROM delivery_durations
