"""Customer churn analysis: labelling, prediction, churn drivers and revenue at risk."""
