"""Approximate reports that use fixed-size, mergeable sketches as a cheaper alternative to exact aggregation."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stallwise.cleaning.tables import clean_values
from stallwise.facts import PURCHASED_AT, RECEIVED_AT, is_delivered, aggregate_by_month
from stallwise.functions.arithmetic import total
from stallwise.functions.dates import fractional_days
from stallwise.operators.joins import lookup_join
from stallwise.reports.customer_value import value_segment
from stallwise.session import pin
from stallwise.sources.schemas import PRODUCT_MEASUREMENT_COLUMNS

# The relative rank error of an approximate percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2_000
# 2^14 HyperLogLog buckets give a standard error of 0.8%.
HLL_LG_CONFIG_K = 14


def approx_monthly_customers(orders: DataFrame) -> DataFrame:
    """Estimate monthly and cumulative distinct customer counts."""
    # Hash the id because the sketch ignores empty strings.
    customer_hash = F.when(F.col("customer_id").isNotNull(), F.xxhash64("customer_id"))
    monthly_sketches = aggregate_by_month(
        orders.dropna(subset=PURCHASED_AT),
        F.hll_sketch_agg(customer_hash, HLL_LG_CONFIG_K).alias("sketch"),
    )
    return monthly_sketches.select(
        "month",
        F.hll_sketch_estimate("sketch").alias("customers"),
        F.hll_sketch_estimate(
            F.hll_union_agg("sketch").over(Window.orderBy("month"))
        ).alias("customers_to_date"),
    )


def approx_product_medians(raw_products: DataFrame) -> DataFrame:
    """Estimate the median of each product measurement over all exported rows, with exact non-null and null counts."""
    summaries = [
        F.struct(
            F.lit(measure).alias("measure"),
            F.count(measure).alias("value_count"),
            F.count_if(F.col(measure).isNull()).alias("missing_count"),
            F.percentile_approx(measure, 0.5, PERCENTILE_ACCURACY).alias(
                "approx_median"
            ),
        )
        for measure in PRODUCT_MEASUREMENT_COLUMNS
    ]
    return (
        clean_values(raw_products, "products")
        .agg(F.array(*summaries).alias("rows"))
        .select(F.inline("rows"))
    )


def approx_clv_segments(order_sales: DataFrame) -> DataFrame:
    """Segment customers by approximate spend quartile. Ties share a segment, so segment sizes may differ."""
    customer_totals = order_sales.groupBy("customer_id").agg(
        total("revenue").alias("total_spent")
    )
    spend = F.col("total_spent").cast("double")
    cut_offs = customer_totals.agg(
        F.percentile_approx(spend, [0.25, 0.5, 0.75], PERCENTILE_ACCURACY)
    ).scalar()
    quartile = 1 + F.coalesce(
        F.array_size(F.filter("cut_offs", lambda cut_off: spend <= cut_off)), F.lit(0)
    )
    return (
        customer_totals.withColumn("cut_offs", cut_offs)
        .select("customer_id", "total_spent", quartile.alias("clv_quartile"))
        .withColumn("clv_segment", value_segment(F.col("clv_quartile")))
    )


def approx_delivery_percentiles(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 delivery times, in days, for each non-null customer state."""
    delivery_days = fractional_days(F.col(PURCHASED_AT), F.col(RECEIVED_AT))
    durations = pin(
        orders.filter(is_delivered())
        .select("customer_id", delivery_days.alias("days"))
        .dropna()
    )
    percentiles = {"p50_days": 0.5, "p90_days": 0.9, "p99_days": 0.99}
    estimates = F.percentile_approx(
        "days", list(percentiles.values()), PERCENTILE_ACCURACY
    )
    return (
        lookup_join(
            durations,
            customers.select("customer_id", "customer_state").dropna(),
            "customer_id",
        )
        .groupBy("customer_state")
        .agg(
            F.count("*").alias("timed_orders"),
            *[estimates[index].alias(name) for index, name in enumerate(percentiles)],
        )
    )
