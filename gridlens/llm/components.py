"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.llm.texts import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of the links (a, b); equal roots mean connected.

    In each round every node joins the neighbour with the lowest hash, and the
    joined nodes become the nodes of a smaller graph.  The hash order keeps
    long chains short, so the rounds grow with the logarithm of the graph.
    Links, maps and rounds stay in stored tables; only "is any link left" comes
    to the driver.
    """
    both = links.filter("a != b").select("a", "b").union(links.filter("a != b").select(F.col("b"), F.col("a")))
    graph, maps = stored(both.distinct(), "links"), []
    while not graph.isEmpty():
        order = F.struct(F.xxhash64("b").alias("h"), F.col("b").alias("to"))
        lowest = graph.groupBy("a").agg(F.min(order).alias("low"), F.min(F.xxhash64("a")).alias("own"))
        to = F.when(F.col("low.h") < F.col("own"), F.col("low.to")).otherwise(F.col("a"))
        joined = stored(lowest.select(F.col("a").alias("node"), to.alias("root")), "component-round")
        maps.append(joined)
        left = joined.select(F.col("node").alias("a"), F.col("root").alias("ra"))
        right = joined.select(F.col("node").alias("b"), F.col("root").alias("rb"))
        graph = stored(graph.join(left, "a").join(right, "b").filter("ra != rb")
                       .select(F.col("ra").alias("a"), F.col("rb").alias("b")).distinct(), "links")
    if not maps:
        return graph.select(F.col("a").alias("node"), F.col("b").alias("root"))
    roots = maps.pop()
    while maps:
        later = roots.select(F.col("node").alias("root"), F.col("root").alias("last"))
        roots = stored(maps.pop().join(later, "root", "left")
                       .select("node", F.coalesce("last", "root").alias("root")), "component-roots")
    return roots


def lowest_of_component(members: DataFrame, links: DataFrame, node: str, value: str) -> DataFrame:
    """``members`` (unique nodes with a value) with ``component_id``, the lowest value of their component."""
    roots = connected_components(links)
    rooted = stored(members.join(roots, members[node] == roots["node"], "left")
                    .select(members["*"], F.coalesce(roots["root"], members[node]).alias("root")), "rooted")
    lowest = stored(rooted.groupBy("root").agg(F.min(value).alias("component_id")), "lowest")
    return rooted.join(lowest, "root").drop("root")
