"""Churn scoring based on four fixed rules, for use without a trained model."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_SCORE = 100
# Each entry is (minimum score, risk band, recommended action).
RISK_BANDS = (
    (60, "High", "retention offer"),
    (30, "Medium", "re-engagement email"),
    (0, "Low", "standard engagement"),
)


def rule_score() -> Column:
    """Sum the points of the rules that a customer's features match. Matching all four gives MAX_SCORE."""
    rules = [
        (F.col("order_frequency") == 1, 40),
        (F.col("total_spend") < 100, 20),
        (F.col("avg_review_score") < 3, 25),
        (F.col("avg_installments") > 6, 15),
    ]
    return sum(F.when(condition, points).otherwise(0) for condition, points in rules)


def with_rule_score(customers: DataFrame) -> DataFrame:
    """Add `score`, `risk_band` and `action` to a feature table."""
    score = F.col("score")
    return customers.withColumn("score", rule_score()).withColumns(
        {
            "risk_band": F.coalesce(
                *[F.when(score >= min_score, band) for min_score, band, _ in RISK_BANDS]
            ),
            "action": F.coalesce(
                *[
                    F.when(score >= min_score, action)
                    for min_score, _, action in RISK_BANDS
                ]
            ),
        }
    )


def with_rule_probability(customers: DataFrame) -> DataFrame:
    """Add the score as a `probability` from 0 to 1, so that the rules can be evaluated like a model."""
    return customers.withColumn("probability", rule_score() / MAX_SCORE)
