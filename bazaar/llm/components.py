"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, functions as F


def _star(links: DataFrame, larger: bool) -> DataFrame:
    """Every node's larger (else its smaller) neighbours, and itself, joined to the least node around it."""
    both = links if not larger else links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    moved = both.join(least, "a")
    if larger:
        return moved.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
    itself = least.where("a > least").select("a", F.col("least").alias("b"))
    return moved.where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(itself).distinct()


def _digest(links: DataFrame) -> Row:
    return links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()


def connected_components(links: DataFrame) -> DataFrame:
    """node and component (its least node) for every node that `links` (a, b: long) joins to another.

    Large-star and small-star steps in turn until nothing moves; each pair of steps is
    written to the checkpoint folder. Repeated, reversed and null links do no harm. To add
    links to known components, pass these (node, component) as links too: it takes fewer steps."""
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = _digest(links)
    while True:
        links = _star(_star(links, True), False).checkpoint()
        state = _digest(links)
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        before = state
