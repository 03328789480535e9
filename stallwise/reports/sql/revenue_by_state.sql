SELECT *, CAST(row_number() OVER (ORDER BY revenue DESC, customer_state) AS INTEGER) AS revenue_rank
FROM (
    SELECT customer_state, CAST(coalesce(sum(price), 0) AS DECIMAL(28, 2)) AS revenue
    FROM delivered_sales
    JOIN clean_customers USING (customer_id)
    WHERE customer_state IS NOT NULL
    GROUP BY customer_state
)
