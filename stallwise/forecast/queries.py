"""Queries for each forecasting step, run on a warehouse or raw export directory."""

from pyspark.sql import DataFrame, SparkSession
from stallwise.warehouse import open_warehouse
