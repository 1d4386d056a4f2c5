"""Connected components of a graph whose edges are a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mvtariff.llm.staging import staged


def _is_star_forest(edges: DataFrame) -> bool:
    """Whether every node hangs from one parent that hangs from none."""
    parents = edges.select(F.col("parent").alias("node"), F.lit(0).alias("as_child")).distinct()
    children = edges.select(F.col("child").alias("node"), F.lit(1).alias("as_child"))
    return parents.union(children).groupBy("node").count().where("count > 1").isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """Label the nodes of undirected ``links (a, b)`` with their component.

    Returns ``(node, component)`` for every node that has a link to another and
    is not itself the smallest of its component; ``component`` is the smallest
    node that can be reached.  Alternates large-star and small-star steps
    (Kiveris et al., 2014) until only stars remain: a logarithmic number of
    joins and partial aggregations, none of which gathers a component.
    """
    edges = staged(
        links.where("a <> b").select(F.greatest("a", "b").alias("child"), F.least("a", "b").alias("parent")).distinct(),
        "edges",
    )
    while not _is_star_forest(edges):
        both = edges.union(edges.select("parent", "child")).toDF("node", "other")
        nearest = both.groupBy("node").agg(F.min("other").alias("least"))
        large = (
            both.join(nearest, "node")
            .where("other > node")
            .select(F.col("other").alias("child"), F.least("node", "least").alias("parent"))
            .distinct()
        )
        lowest = large.groupBy("child").agg(F.min("parent").alias("least"))
        small = (
            large.join(lowest, "child")
            .select(F.explode(F.array(F.struct("child", "least"), F.struct(F.col("parent").alias("child"), "least"))).alias("e"))
            .select(F.col("e.child").alias("child"), F.col("e.least").alias("parent"))
            .where("child <> parent")
            .distinct()
        )
        edges = staged(small, "edges")
    return edges.select(F.col("child").alias("node"), F.col("parent").alias("component"))
