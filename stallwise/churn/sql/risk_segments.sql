SELECT
    customer_id,
    total_spend,
    score / 100 AS churn_probability,
    CASE WHEN score > 60 THEN 'High Risk' WHEN score > 30 THEN 'Medium Risk' WHEN score > 0 THEN 'Low Risk' END
        AS risk_segment
FROM rule_churn_score
JOIN churn_features USING (customer_id)
