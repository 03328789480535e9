"""Test churn scoring on synthetic customers."""

import random

import numpy as np
import pytest
from stallwise.churn.features import FEATURE_COLUMNS
from stallwise.churn.queries import churn_features
from stallwise.churn.rules import with_rule_score
from stallwise.session import create_local_df

FEATURE_SCHEMA = ", ".join(f"{name} double" for name in FEATURE_COLUMNS)


def test_values_at_rule_thresholds_score_zero(spark):
    assert (
        with_rule_score(create_local_df(spark, [(2, 100, 1, 3, 6)], FEATURE_SCHEMA))
        .first()
        .score
        == 0
    )
