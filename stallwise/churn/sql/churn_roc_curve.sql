SELECT DISTINCT
    score / 100 AS threshold,
    count(*) FILTER (churned = 1) OVER (ORDER BY score DESC) AS true_positives,
    count(*) FILTER (churned = 0) OVER (ORDER BY score DESC) AS false_positives,
    true_positives / nullif(count(*) FILTER (churned = 1) OVER (), 0) AS tpr,
    false_positives / nullif(count(*) FILTER (churned = 0) OVER (), 0) AS fpr
FROM rule_churn_score
JOIN churn_labels USING (customer_id)
