"""Connected components of a graph that may hold very large stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node of each node's component, for edges (a, b) of any ordered type.

    Returns node and component; nodes without an edge to another are absent. Alternates the
    large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014): each round points nodes at smaller ones until every component is a star,
    and the edges never become more. Neighbours of a node are only joined and aggregated, so
    that a node with very many can be split over tasks.
    """
    edge = lambda a, b: [F.greatest(a, b).alias("node"), F.least(a, b).alias("component")]
    now = edges.where("a != b").select(*edge("a", "b")).distinct().checkpoint()
    seen = None
    while True:
        mark = now.agg(F.count("*"), F.sum(F.xxhash64("node", "component").cast("decimal(38)"))).first()
        if mark == seen or not mark[0]:
            return now
        seen = mark
        both = now.union(now.select("component", "node")).toDF("u", "v")
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where("v > u").join(least, "u").select("v", "m").distinct().toDF("u", "v")
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where("v != m").select("v", "m").union(least)
        now = small.distinct().toDF("node", "component").checkpoint()
