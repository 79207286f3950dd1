"""Compute connected components from an edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from ratecast.llm.frames import materialize


def connected_components(undirected_df: DataFrame) -> DataFrame:
    """Given undirected ``(id, parent)`` edges, return each ``id`` with its component's minimum id as ``parent``.

    The minimum id of a component has no row of its own. Small-star and large-star steps (Kiveris et al., 2014)
    alternate until every component is a star. They never increase the edge count, need about log(n) iterations even for
    a chain, and use only min aggregations and joins, so a high-degree node's neighbours are never collected in a list.
    """
    oriented_df = undirected_df.select(
        greatest("id", "parent").alias("id"), least("id", "parent").alias("parent")
    )
    edges_df = materialize(
        oriented_df.where(col("id") != col("parent")).distinct(), "links"
    )
    while not _is_star_forest(edges_df):
        edges_df = materialize(_large_star(_small_star(edges_df)).distinct(), "links")
    return edges_df


def _get_min_parents(edges_df: DataFrame) -> DataFrame:
    return materialize(
        edges_df.groupBy("id").agg(F.min("parent").alias("lowest")), "parents"
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its other parents to that node's minimum parent."""
    child = when(col("parent") == col("lowest"), col("id")).otherwise(col("parent"))
    return edges_df.join(_get_min_parents(edges_df), "id").select(
        child.alias("id"), col("lowest").alias("parent")
    )


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Reconnect each node to its parent's minimum parent, if there is one."""
    grandparents_df = _get_min_parents(edges_df).withColumnRenamed("id", "parent")
    return edges_df.join(grandparents_df, "parent", "left").select(
        "id", coalesce("lowest", "parent").alias("parent")
    )


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Check whether every node that has a parent has degree 1."""
    endpoints_df = edges_df.select(
        posexplode(array("parent", "id")).alias("is_child", "end")
    )
    degrees_df = endpoints_df.groupBy("end").agg(
        F.max("is_child").alias("is_child"), count("*").alias("links")
    )
    return degrees_df.where((col("is_child") == 1) & (col("links") > 1)).isEmpty()
