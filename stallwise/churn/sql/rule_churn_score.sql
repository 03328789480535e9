SELECT
    customer_id,
    if(order_frequency = 1, 40, 0)
        + if(total_spend < 100, 20, 0)
        + if(avg_review_score < 3, 25, 0)
        + if(avg_installments > 6, 15, 0) AS score,
    CASE WHEN score >= 60 THEN 'High' WHEN score >= 30 THEN 'Medium' ELSE 'Low' END AS risk_band,
    CASE risk_band
        WHEN 'High' THEN 'retention offer'
        WHEN 'Medium' THEN 're-engagement email'
        ELSE 'standard engagement'
    END AS action
FROM churn_features
