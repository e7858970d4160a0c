"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from backlogflow.session import materialize


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """``node`` and ``component`` (the smallest node it is connected to) of every linked node but the smallest.

    Every node keeps its link to its smallest neighbour and hands its other
    links on to that neighbour, until each node has one smaller neighbour left;
    the resulting trees are then flattened by jumping from parent to
    grandparent.  Each step is a minimum (combined before the shuffle) and a
    join of two written tables, whose hot keys Spark splits; nothing is
    gathered by component.  Links with a null end are left out.
    """
    pairs = materialize(
        links.select(F.greatest(left, right).alias("node"), F.least(left, right).alias("below"))
        .where(F.col(left).isNotNull() & F.col(right).isNotNull() & (F.col("node") > F.col("below")))
        .distinct()
    )
    while True:
        parents = materialize(pairs.groupBy("node").agg(F.min("below").alias("parent")))
        rest = materialize(
            pairs.join(parents, "node")
            .where(F.col("below") > F.col("parent"))
            .select(F.col("below").alias("node"), F.col("parent").alias("below"))
            .distinct()
        )
        if rest.isEmpty():
            break
        pairs = parents.withColumnRenamed("parent", "below").unionByName(rest)
    while True:
        above = parents.select(F.col("node").alias("parent"), F.col("parent").alias("grandparent"))
        jumped = materialize(
            parents.join(above, "parent", "left").select(
                "node", F.coalesce("grandparent", "parent").alias("parent"), F.col("grandparent").isNotNull().alias("moved")
            )
        )
        if jumped.where("moved").isEmpty():
            return jumped.select("node", F.col("parent").alias("component"))
        parents = jumped.select("node", "parent")
