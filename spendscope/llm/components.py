"""Connected components of a table of links, by large-star and small-star rounds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendscope.llm.storage import stored


def _hung_on_smallest(links: DataFrame, both_ways: bool) -> DataFrame:
    """Hang each node's neighbours on the smallest of them and itself.

    ``links`` has (node, other) with ``other`` the smaller. The large star uses
    links in both directions and moves larger neighbours only; the small star
    uses smaller neighbours and moves the node itself too. The minimum is
    aggregated before it is joined back, so a node with very many neighbours
    does not gather them in one task.
    """
    pairs = links
    if both_ways:
        pairs = links.union(links.select("other", "node"))
    smallest = pairs.groupBy("node").agg(F.min("other").alias("low"))
    smallest = smallest.select("node", F.least("node", "low").alias("low"))
    joined = pairs.join(smallest, "node")
    if both_ways:
        moved = joined.where(F.col("other") > F.col("node")).select(F.col("other").alias("node"), "low")
    else:
        moved = joined.select(F.col("other").alias("node"), "low").union(smallest)
    return (moved.where(F.col("node") > F.col("low"))
            .select("node", F.col("low").alias("other")).distinct())


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b) but the smallest of each component.

    ``component`` is the smallest node reachable. The links shrink to stars in
    a number of rounds that grows with the logarithm of the longest chain; each
    round's links are written to the shared checkpoint folder.
    """
    ordered = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other"))
    now = stored(ordered.where("node > other").distinct(), "links")
    state = None
    while True:
        # Stars are reached when a round changes nothing.
        check = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if check == state or not check[0]:
            return now.select("node", F.col("other").alias("component"))
        state = check
        now = stored(_hung_on_smallest(_hung_on_smallest(now, True), False), "links")
