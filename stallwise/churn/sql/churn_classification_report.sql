WITH verdicts AS (
    SELECT churned, CAST(score > 50 AS INTEGER) AS prediction
    FROM rule_churn_score
    JOIN churn_labels USING (customer_id)
),
classes AS (
    SELECT
        CAST(class AS VARCHAR) AS label,
        count(*) FILTER (churned = prediction) AS correct,
        count(*) FILTER (churned = class) AS members,
        coalesce(correct / nullif(count(*) FILTER (prediction = class), 0), 0) AS p,
        coalesce(correct / nullif(members, 0), 0) AS r,
        coalesce(2 * p * r / nullif(p + r, 0), 0) AS f
    FROM (VALUES (0), (1)) known (class)
    LEFT JOIN verdicts ON class IN (churned, prediction)
    GROUP BY class
)
SELECT label, p AS "precision", r AS recall, f AS f1, members AS support FROM classes
UNION ALL
SELECT 'macro avg', avg(COLUMNS('^[prf]$')), CAST(sum(members) AS BIGINT) FROM classes
UNION ALL
SELECT 'weighted avg', sum(COLUMNS('^[prf]$') * members) / greatest(sum(members), 1), CAST(sum(members) AS BIGINT)
FROM classes
UNION ALL
SELECT 'accuracy', sum(correct) / greatest(sum(members), 1) AS share, share, share, CAST(sum(members) AS BIGINT)
FROM classes
