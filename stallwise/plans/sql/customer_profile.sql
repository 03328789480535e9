SELECT
    customer_id,
    customer_state,
    total_spend,
    days_since_purchase,
    churn_labels.churned,
    clv_segment,
    segment AS rfm_segment,
    score,
    risk_band
FROM churn_labels
JOIN churn_features USING (customer_id)
JOIN rule_churn_score USING (customer_id)
LEFT JOIN clean_customers USING (customer_id)
LEFT JOIN customer_lifetime_value USING (customer_id)
LEFT JOIN rfm_segments USING (customer_id)
