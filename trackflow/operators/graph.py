"""Connected components of a graph held as a table of edges.

Alternates two steps until nothing changes. In the first, every node hands its
larger neighbours to the smallest node it knows; in the second, its smaller
ones. Both keep the components and never add edges, and the edges end as stars
around each component's smallest node after a number of rounds that grows with
the logarithm of the graph, not with the length of its paths.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackflow.session import written_table


def _regroup(edges: DataFrame) -> DataFrame:
    """Connect each ``v`` of a ``u`` to the smallest node that ``u`` knows; ``u`` itself counts."""
    smallest = edges.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("low"))
    return edges.join(smallest, "u").select("u", "v", "low")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (columns a, b) with the smallest node of its component.

    Returns node and component. Loops, repeated edges and either direction are
    fine; nodes without an edge to another node are not returned.
    """
    tree = written_table(
        edges.filter("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "components"
    )
    state = None
    while True:
        both = tree.union(tree.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _regroup(both).filter("v > u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        small = _regroup(large)
        tree = written_table(
            small.select("u", F.col("low").alias("v"))
            .union(small.filter("v <> low").select(F.col("v").alias("u"), F.col("low").alias("v")))
            .distinct(),
            "components",
        )
        now = tree.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            return tree.select(F.col("u").alias("node"), F.col("v").alias("component"))
        state = now
