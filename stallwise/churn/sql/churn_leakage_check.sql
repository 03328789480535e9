WITH candidates (feature) AS (
    VALUES
        ('order_frequency'), ('total_spend'), ('avg_order_value'), ('avg_review_score'), ('avg_installments'),
        ('days_since_purchase')
),
ranked AS (
    SELECT feature, churned, (rank() OVER by_value + count(*) OVER by_value) / 2 AS mean_rank
    FROM (
        UNPIVOT (
            SELECT f.* EXCLUDE customer_id, coalesce(days_since_purchase, 0) AS days_since_purchase
            FROM churn_features f
            JOIN churn_labels USING (customer_id)
        ) ON CAST(COLUMNS(* EXCLUDE churned) AS DOUBLE) INTO NAME feature VALUE amount
    )
    WINDOW by_value AS (PARTITION BY feature ORDER BY round(amount, 6))
),
separation AS (
    SELECT
        feature,
        (sum(mean_rank * churned) - sum(churned) * (sum(churned) + 1) / 2)
            / nullif(sum(churned) * sum(1 - churned), 0) AS auc
    FROM ranked
    GROUP BY feature
)
SELECT feature, auc, auc IN (0, 1) AS leaky
FROM candidates
LEFT JOIN separation USING (feature)
