"""Distributed connected components for graphs of any size and topology."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallwise.llm.frames import skew_join_groups
from stallwise.session import pin


def _build_edges(df: DataFrame, src: Column, dst: Column) -> DataFrame:
    edges_df = df.select(
        F.greatest(src, dst).alias("upper"), F.least(src, dst).alias("lower")
    )
    return pin(edges_df.filter(F.col("upper") != F.col("lower")).distinct())


def connected_components(edge_list_df: DataFrame) -> DataFrame:
    """Map each `node` in a two-column edge list to its `root`, the smallest node in its connected component.

    In each iteration, every node takes its smallest neighbour as its parent. Edges to a parent are then shortcut to the
    grandparent, and other edges move to the parents of their endpoints, until only star graphs remain (based on Liu and
    Tarjan, 2019). The edge count never increases, and long paths shrink geometrically. Self-loops and edges with a null
    endpoint are ignored.
    """
    edges_df = _build_edges(edge_list_df, edge_list_df[0], edge_list_df[1])
    while True:
        endpoints_df = edges_df.select(
            F.explode(F.array("upper", "lower")).alias("node"), "lower"
        )
        nodes_df = pin(
            endpoints_df.groupBy("node").agg(
                F.min("lower").alias("parent"), F.count("*").alias("degree")
            )
        )
        if not nodes_df.filter("parent < node AND degree > 1").count():
            return nodes_df.select("node", F.col("parent").alias("root"))
        for endpoint in ("upper", "lower"):
            edges_df = skew_join_groups(
                edges_df,
                nodes_df.toDF(endpoint, f"{endpoint}_parent", "degree"),
                endpoint,
                "degree",
            ).drop("degree")
        src = F.when(F.col("lower") == F.col("upper_parent"), F.col("upper")).otherwise(
            F.col("upper_parent")
        )
        edges_df = _build_edges(edges_df, src, F.col("lower_parent"))
