"""Connected components of large graphs, and rings of alerted cards built on them.

Components come from alternating "large-star" and "small-star" steps: every
node hands the smallest node it knows to its neighbours, which turns each
component into a star around its smallest node within a number of rounds that
grows with the logarithm of the graph's size, whatever its diameter. Each step
is a combining aggregate and a join. Lineage is cut with ``checkpoint()`` every
round, into the session's shared checkpoint folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paystream.functions.timebuckets import MINUTE, bucket_start, shift

def alert_edges(silver: DataFrame, alerts: DataFrame, size_minutes: int = 5) -> DataFrame:
    """Distinct (card, merchant) pairs with a payment inside one of the card's alert windows.

    Alert windows start on whole minutes and last ``size_minutes``, so a
    payment can only be in the windows starting at its minute or up to
    ``size_minutes - 1`` minutes before: an equi-join on (card, start)
    replaces a range join.
    """
    minute = bucket_start(F.col("kafka_timestamp"), MINUTE)
    starts = F.array(*[shift(minute, -k * MINUTE) for k in range(size_minutes)])
    candidates = silver.select("card_id", "merchant_id", F.explode(starts).alias("window_start"))
    hits = candidates.join(alerts.select("card_id", "window_start").distinct(), on=["card_id", "window_start"], how="left_semi")
    return hits.select("card_id", "merchant_id").distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("b", "a"))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("m"))
    moved = down.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(least.select("a", F.col("m").alias("b"))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges(a, b)`` with the smallest node of its component: ``(node, component)``.

    Edges are undirected; repeated edges and loops are allowed, nodes are of
    any orderable type. A node that appears only in loops is left out.
    """
    edges = edges.toDF("a", "b").where("a <> b")
    state = None
    while True:
        edges = _small_star(_large_star(edges)).checkpoint()
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    labels = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return labels.union(edges.select("b", "b").distinct())


def connected_cards(edges: DataFrame) -> DataFrame:
    """Label every card with the least card id of its component: (card_id, ring_id)."""
    edges = edges.checkpoint()
    # a merchant's cards all link to its least card: the same components, without the merchants
    hub = edges.groupBy("merchant_id").agg(F.min("card_id").alias("hub"))
    linked = connected_components(edges.join(hub, on="merchant_id").select("card_id", "hub"))
    cards = edges.select("card_id").distinct()
    return cards.join(linked, cards["card_id"] == linked["node"], "left").select(
        "card_id", F.coalesce("component", "card_id").alias("ring_id")
    )


def card_merchant_rings(silver: DataFrame, alerts: DataFrame) -> DataFrame:
    """Cards in components with at least two cards, with the component's card and merchant counts."""
    edges = alert_edges(silver, alerts)
    labels = connected_cards(edges)
    card_counts = labels.groupBy("ring_id").agg(F.count(F.lit(1)).alias("cards"))
    merchant_counts = (
        edges.join(labels, on="card_id")
        .select("ring_id", "merchant_id")
        .distinct()
        .groupBy("ring_id")
        .agg(F.count(F.lit(1)).alias("merchants"))
    )
    rings = card_counts.filter(F.col("cards") >= F.lit(2)).join(merchant_counts, on="ring_id")
    return labels.join(rings, on="ring_id").select("card_id", "ring_id", "cards", "merchants")
