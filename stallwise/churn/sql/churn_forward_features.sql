WITH period AS (
    SELECT max(order_purchase_timestamp) - INTERVAL 181 DAY AS cut_off FROM clean_orders
),
past AS (
    SELECT *, order_status = 'delivered' AND order_delivered_customer_date <= (SELECT cut_off FROM period) AS received
    FROM clean_orders
    WHERE order_purchase_timestamp <= (SELECT cut_off FROM period)
),
frequencies AS (
    SELECT customer_id, count(order_id) FILTER (received) AS order_frequency FROM past GROUP BY customer_id
),
spending AS (
    SELECT customer_id, sum(price) AS spend, avg(price) AS unit_price
    FROM past
    JOIN clean_order_items USING (order_id)
    WHERE received
    GROUP BY customer_id
),
opinions AS (
    SELECT customer_id, avg(review_score) AS score
    FROM past
    JOIN clean_reviews USING (order_id)
    WHERE review_answer_timestamp <= (SELECT cut_off FROM period)
    GROUP BY customer_id
),
financing AS (
    SELECT customer_id, avg(payment_installments) AS installments
    FROM past
    JOIN clean_payments USING (order_id)
    GROUP BY customer_id
)
SELECT
    customer_id,
    order_frequency,
    CAST(coalesce(spend, 0) AS DECIMAL(28, 2)) AS total_spend,
    coalesce(unit_price, 0) AS avg_order_value,
    coalesce(score, 0) AS avg_review_score,
    coalesce(installments, 0) AS avg_installments,
    churned
FROM frequencies
JOIN churn_labels USING (customer_id)
LEFT JOIN spending USING (customer_id)
LEFT JOIN opinions USING (customer_id)
LEFT JOIN financing USING (customer_id)
