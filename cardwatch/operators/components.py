"""Connected components of a link table, computed with joins and aggregates only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.session import materialized


def _fingerprint(links: DataFrame) -> tuple:
    row = links.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(node, root))")).first()
    return tuple(row)


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """Each node that has a link to another node, with the smallest node reachable from it.

    Returns ``node`` and ``component_id``; the smallest node of a component is
    not listed.  Links are undirected; repeated links, links of a node to itself
    and links with a null end are allowed and add nothing.  An empty table gives
    an empty result.

    Each round points every node at the smallest of its neighbours, first from
    larger nodes and then from smaller ones, so that chains shrink by a constant
    factor or better (alternating large-star and small-star steps).  A round is
    written to the session's shared folder, which ends its lineage.  Neighbours
    are never gathered in one row: hot nodes are split by the skew join.
    """
    a, b = F.col(left), F.col(right)
    current = materialized(
        links.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).distinct(),
        "components",
    )
    before = _fingerprint(current)
    while before[0]:
        both = current.unionByName(current.select(F.col("root").alias("node"), F.col("node").alias("root")))
        nearest = both.groupBy("node").agg(F.min("root").alias("low")).select("node", F.least("node", "low").alias("low"))
        large = (
            both.where("root > node")
            .join(nearest, "node")
            .select(F.col("root").alias("node"), F.col("low").alias("root"))
            .distinct()
        )
        lowest = large.groupBy("node").agg(F.min("root").alias("low"))
        small = (
            large.join(lowest, "node")
            .select(F.when(F.col("root") == F.col("low"), F.col("node")).otherwise(F.col("root")).alias("node"),
                    F.col("low").alias("root"))
            .distinct()
        )
        current = materialized(small, "components")
        after = _fingerprint(current)
        if after == before:
            break
        before = after
    return current.withColumnRenamed("root", "component_id")
