"""Queries that build each clean table from the raw export directory."""

from pyspark.sql import DataFrame, SparkSession

from stallwise.cleaning import tables
from stallwise.sources.exports import RawExports


def clean_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first source row per order, with parsed timestamps and a normalised status."""
    return tables.clean_orders(RawExports(spark, folder)["orders"])


def clean_order_items(spark: SparkSession, folder: str) -> DataFrame:
    """Return order items that have order and product ids, with parsed price, freight and shipping deadline."""
    return tables.clean_items(RawExports(spark, folder)["items"])


def clean_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first source row per customer account, with a normalised city and state."""
    return tables.clean_customers(RawExports(spark, folder)["customers"])


def clean_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first source row per product, with the category translated and missing measurements imputed."""
    exports = RawExports(spark, folder)
    return tables.clean_products(exports["products"], exports["translation"])


def clean_sellers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first source row per seller, with a normalised city and state."""
    return tables.clean_sellers(RawExports(spark, folder)["sellers"])


def clean_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Return payments that have an order id, with parsed amount and installments."""
    return tables.clean_payments(RawExports(spark, folder)["payments"])


def clean_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first source row per review, with parsed values and without the free-text columns."""
    return tables.clean_reviews(RawExports(spark, folder)["reviews"])
