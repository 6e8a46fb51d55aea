"""Connected components of a graph of links, as joins and aggregations."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonescore.session import staged


def components(links: DataFrame, store: Callable[[DataFrame], DataFrame] = staged) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); a component is named by its smallest node.

    Each round takes the smallest name among a node's neighbours, then the
    name of that name, so long chains shrink by half a round. Rounds end when
    no name changes. ``store`` writes a round's table and reads it back.
    """
    both = store(links.select("a", "b").union(links.select("b", "a")).distinct())
    names = store(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("component")))
    while True:
        near = (
            both.join(names, both["b"] == names["node"])
            .groupBy("a")
            .agg(F.min("component").alias("near"))
            .join(names, F.col("a") == names["node"])
            .select("node", F.least("near", "component").alias("component"), F.col("component").alias("before"))
        )
        of_name = near.select(F.col("node").alias("name"), F.col("component").alias("further"))
        near = near.join(of_name, near["component"] == of_name["name"], "left")
        names = store(near.select("node", F.least("component", "further").alias("component"), "before"))
        if names.filter("component <> before").isEmpty():
            return names.select("node", "component")
        names = names.select("node", "component")
