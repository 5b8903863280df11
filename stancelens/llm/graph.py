"""Connected components of graphs too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stancelens.llm.common import saved


def components(edges: DataFrame) -> DataFrame:
    """(``node``, ``component``) for every node of the edges (``a``, ``b``).

    Nodes are whole numbers, and a component is named by one of its nodes. Each
    round merges every node into the least of its neighbours and itself and goes
    on with the edges between merged nodes, of which few are left after a few
    rounds. A hub with very many edges only adds rows to sums that are combined
    before the shuffle and to joins that Spark can split. Edges with a null end
    don't count; a loop makes its node a component of its own.
    """
    edges = edges.where("a is not null and b is not null").select("a", "b")
    result = None
    while True:
        both = edges.select(F.col("a").alias("node"), F.col("b").alias("other")).union(edges.select(F.col("b"), F.col("a")))
        merged = saved(both.groupBy("node").agg(F.min("other").alias("least")).select("node", F.least("node", "least").alias("to")))
        if result is None:
            result = merged.withColumnRenamed("to", "component")
        else:
            step = merged.select(F.col("node").alias("component"), "to")
            result = result.join(step, "component", "left").select("node", F.coalesce("to", "component").alias("component"))
        edges = (
            edges.join(merged.select(F.col("node").alias("a"), F.col("to").alias("x")), "a")
            .join(merged.select(F.col("node").alias("b"), F.col("to").alias("y")), "b")
            .where("x != y")
            .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
            .distinct()
        )
        edges = saved(edges)
        if edges.isEmpty():
            return saved(result)
