"""Distributed connected components for corpus-scale graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    least,
    posexplode,
    when,
)

from rowfold.operators.joins import attach
from rowfold.plans.workspace import materialize, release


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root node to the smallest node in its component, given edges from ``node`` to a smaller ``root``.

    In each iteration, every node picks its smallest neighbor as its parent, moves its other edges to that parent,
    and shortcuts to its grandparent (based on Liu and Tarjan). Path lengths halve and the edge count never grows.
    """
    edges = materialize(edges.select("node", "root").distinct(), "links")
    while not _is_star_forest(edges):
        parents = edges.groupBy("node").agg(F.min("root").alias("parent"))
        joined = attach(
            attach(edges, parents, ["node"]),
            parents.toDF("root", "grandparent"),
            ["root"],
        )
        src = when(col("root") == col("parent"), col("node")).otherwise(col("parent"))
        dst = coalesce("grandparent", "root")
        updated_edges = joined.select(
            greatest(src, dst).alias("node"), least(src, dst).alias("root")
        )
        previous_edges = edges
        edges = materialize(updated_edges.filter("node != root").distinct(), "links")
        release(previous_edges)
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every ``node`` has exactly one outgoing edge and every ``root`` has none."""
    endpoints = edges.select(posexplode(array("root", "node")).alias("is_node", "end"))
    role_counts = endpoints.groupBy("end").agg(
        (F.sum("is_node") + 1 - F.min("is_node")).alias("roles")
    )
    return role_counts.filter("roles > 1").count() == 0
