"""Users linked through shared card numbers, as connected components.

Every user of a shared card is linked to the card's smallest user, so a card
gives one link for each of its users, however many there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.operators.components import connected_components
from cardwatch.session import materialized


def shared_card_edges(raw_trx: DataFrame) -> DataFrame:
    """Distinct (card_number, user_id) pairs of cards with two or more users."""
    edges = (
        raw_trx.where(F.col("card_number").isNotNull() & F.col("user_id").isNotNull())
        .select("card_number", "user_id")
        .distinct()
    )
    shared = edges.groupBy("card_number").agg(F.count(F.lit(1)).alias("_users")).where("_users >= 2")
    return edges.join(shared.select("card_number"), "card_number", "left_semi")


def card_rings(raw_trx: DataFrame) -> DataFrame:
    """One row per user in a component of two or more users linked by shared cards."""
    edges = materialized(shared_card_edges(raw_trx), "shared-cards")
    hubs = edges.groupBy("card_number").agg(F.min("user_id").alias("hub"))
    reached = connected_components(edges.join(hubs, "card_number"), "user_id", "hub")
    # The smallest user of a component is not among its nodes.
    labels = reached.select(F.col("node").alias("user_id"), "component_id").unionByName(
        reached.select(F.col("component_id").alias("user_id"), "component_id").distinct()
    )
    rings = edges.join(labels, "user_id").groupBy("component_id").agg(
        F.count_distinct("user_id").alias("component_size"), F.count_distinct("card_number").alias("shared_cards")
    )
    return labels.join(rings, "component_id").select("user_id", "component_id", "component_size", "shared_cards")
