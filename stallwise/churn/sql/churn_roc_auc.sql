-- The Mann-Whitney statistic, with tied scores sharing their mean rank.
SELECT
    count(*) FILTER (churned = 1) AS positives,
    count(*) FILTER (churned = 0) AS negatives,
    (sum(mean_rank * churned) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS auc
FROM (
    SELECT churned, (rank() OVER (ORDER BY score) + count(*) OVER (ORDER BY score)) / 2 AS mean_rank
    FROM rule_churn_score
    JOIN churn_labels USING (customer_id)
)
