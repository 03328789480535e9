"""Test the physical plan properties that queries need to scale to large tables."""

import re
from types import SimpleNamespace

import pytest

from stallwise.catalog import QUERIES
from stallwise.session import CHECKPOINT_DIR_KEY, overriding, get_shared_folder
from tests.comparison import get_executed_plan


def test_null_id_filters_are_pushed_down(spark, small_folder):
    assert (
        "PushedFilters: [IsNotNull(order_id), IsNotNull(product_id)]"
        in get_executed_plan(QUERIES["clean_order_items"](spark, small_folder))
    )


@pytest.mark.parametrize(
    "name, scans, shuffles",
    [
        ("clean_orders", 1, 1),
        ("payment_reconciliation", 3, 3),
        ("rule_churn_score", 4, 6),
        ("approx_clv_segments", 2, 3),
    ],
)
def test_tables_are_scanned_once_and_partitioning_is_reused(
    spark, small_folder, name, scans, shuffles
):
    with overriding(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        plan = get_executed_plan(QUERIES[name](spark, small_folder))
    assert (
        plan.count("FileScan"),
        len(re.findall(r"- Exchange hashpartitioning", plan)),
    ) == (scans, shuffles)
    assert not re.search("Broadcast|Cartesian|EvalPython", plan)


def make_mock_cluster_session(conf: dict) -> SimpleNamespace:
    return SimpleNamespace(
        conf=conf,
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )


def test_cluster_requires_checkpoint_dir():
    assert (
        get_shared_folder(
            make_mock_cluster_session({CHECKPOINT_DIR_KEY: "hdfs:///scratch"})
        )
        == "hdfs:///scratch"
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_shared_folder(make_mock_cluster_session({}))
