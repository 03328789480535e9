"""Standalone queries for each churn analysis step, run on a warehouse or raw export directory."""

from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from stallwise.churn import features, labels, rules
from stallwise.warehouse import open_warehouse


def churn_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's last purchase date and whether they have been inactive for more than 180 days."""
    return labels.churn_labels(open_warehouse(spark, folder)["orders"])


def churn_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Return the customer count, percentage and training weights of the churned and retained classes."""
    return labels.compute_class_balance(churn_labels(spark, folder))


def churn_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's five behavioural features and churn label."""
    return features.build_churn_features(open_warehouse(spark, folder))


def churn_forward_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return point-in-time features as of the start of the churn period, for training without target leakage."""
    return features.build_point_in_time_features(open_warehouse(spark, folder))


def rule_churn_score(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's rule-based churn score, risk band and recommended action."""
    customers = features.build_unlabelled_features(open_warehouse(spark, folder))
    return rules.with_rule_score(customers).select(
        "customer_id", "score", "risk_band", "action"
    )


def _score_with_rules(spark: SparkSession, folder: str) -> DataFrame:
    customers = features.build_unlabelled_features(open_warehouse(spark, folder))
    return rules.with_rule_probability(customers)
