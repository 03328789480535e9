SELECT
    churned,
    count(*) AS customers,
    100 * count(*) / (SELECT count(*) FROM churn_labels) AS percentage,
    (SELECT count(*) FROM churn_labels) / (2 * count(*)) AS balanced_weight,
    CAST(if(churned = 1, 5, 1) AS DOUBLE) AS boosting_weight
FROM churn_labels
GROUP BY churned
