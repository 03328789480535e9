SELECT
    customer_id,
    count(*) AS item_rows,
    count(price) AS priced_rows,
    CAST(coalesce(sum(price), 0) AS DECIMAL(28, 2)) AS total_spend,
    coalesce(avg(price), 0) AS avg_item_price
FROM delivered_sales
WHERE customer_id IS NOT NULL
GROUP BY customer_id
