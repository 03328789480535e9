"""End-to-end tests for the churn study, which is evaluated on held-out customers."""

import numpy as np
import pytest

from stallwise import open_warehouse
from stallwise.churn.features import build_point_in_time_features
from stallwise.churn.queries import churn_features
from stallwise.sources.tables import read_table
from tests.comparison import assert_same_rows
from tests.samples import write_parquet_exports


def compute_pairwise_auc(predictions) -> float:
    churned, retained = (
        predictions.probability[predictions.churned == label].to_numpy()
        for label in (1, 0)
    )
    return (1 + np.sign(churned[:, None] - retained).mean()) / 2


@pytest.mark.parametrize(
    "periods_back, after_the_cut_off",
    [(0, "2024-07-03 00:00:01"), (1, "2024-01-04 00:00:01")],
)
def test_order_after_cutoff_changes_label_without_feature_leakage(
    spark, tmp_path, periods_back, after_the_cut_off
):
    """The latest purchase is on 31 December, so the two label windows start on 3 July and 4 January."""
    purchases = [
        (customer_id, "2023-05-01") for customer_id in ("silent", "back", "latest")
    ]
    purchases += [
        ("back", after_the_cut_off),
        ("new", after_the_cut_off),
        ("latest", "2024-12-31"),
    ]
    exports = {
        "orders": [
            {
                "order_id": str(n),
                "customer_id": customer_id,
                "order_status": "delivered",
            }
            | dict.fromkeys(
                ["order_purchase_timestamp", "order_delivered_customer_date"], timestamp
            )
            for n, (customer_id, timestamp) in enumerate(purchases)
        ],
        "items": [
            {"order_id": str(n), "product_id": "p", "price": "10" if n < 3 else "99"}
            for n in range(6)
        ],
    }
    warehouse = open_warehouse(spark, write_parquet_exports(tmp_path, exports))
    features = build_point_in_time_features(warehouse, periods_back=periods_back)
    labels = {"silent": 1, "back": 0, "latest": periods_back}
    assert_same_rows(
        features,
        [
            (customer_id, 1, 10, 10.0, 0.0, 0.0, churned)
            for customer_id, churned in labels.items()
        ],
    )
