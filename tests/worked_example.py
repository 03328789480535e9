"""Exact expected results for `six_orders`, calculated by hand independently of the SQL definitions.

The sales are: o1 (customer c1, January) with p1 at 100 and p2 at 50; o2 (c1, February) with p1 at 30; o3 (c2, February)
with p2 at 80; and o4 (c3, April) with p3 at 20. Seller s2 sells p2, and s1 sells the other products.
"""

from datetime import date, datetime, timedelta


def at(month: int, day: int, hour: int = 0) -> datetime:
    return datetime(2018, month, day, hour)


def flatten_panels(panels: dict[str, dict]) -> list[tuple]:
    return [
        (panel, str(label), None if value is None else float(value))
        for panel, values in panels.items()
        for label, value in values.items()
    ]


_KPIS = {
    "total_revenue": 280,
    "total_orders": 4,
    "avg_order_value": 70,
    "avg_review_score": 3,
}
_NEW_CUSTOMERS = dict.fromkeys(
    ["2018-01", "2018-02", "2018-04", "2018-07", "2018-08"], 1
)
# Deliveries took 3, 9 and 18 days, so each bin is 0.3 days wide.
_HISTOGRAM = {bin_number: int(bin_number in (1, 21, 50)) for bin_number in range(1, 51)}

# Rows are (month, state, category, revenue, orders, customers). None marks a rolled-up dimension.
_CUBE = [
    *[("2018-01", state, "toys", 100, 1, 1) for state in ("AA", None)],
    *[("2018-01", state, "livros", 50, 1, 1) for state in ("AA", None)],
    *[("2018-01", state, None, 150, 1, 1) for state in ("AA", None)],
    *[("2018-02", state, "toys", 30, 1, 1) for state in ("AA", None)],
    *[("2018-02", state, "livros", 80, 1, 1) for state in ("AA", None)],
    *[("2018-02", state, None, 110, 2, 2) for state in ("AA", None)],
    *[(None, state, "toys", 130, 2, 1) for state in ("AA", None)],
    *[(None, state, "livros", 130, 2, 2) for state in ("AA", None)],
    *[
        ("2018-04", state, category, 20, 1, 1)
        for state in ("BB", None)
        for category in ("unknown", None)
    ],
    *[(None, state, "unknown", 20, 1, 1) for state in ("BB", None)],
    (None, "AA", None, 260, 3, 2),
    (None, "BB", None, 20, 1, 1),
    (None, None, None, 280, 4, 3),
]
# The date range starts on Monday, 1 January.
_DAYS = [date(2018, 1, 1) + timedelta(day_offset) for day_offset in range(91)]
_DAILY_REVENUE = {0: 150, 31: 30, 32: 80, 90: 20}
_UPLIFT_MARGIN = 1.959963984540054 * (2_450 / 2 + 50 / 2) ** 0.5
