"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.llm.staging import written


def _lowest(links: DataFrame) -> DataFrame:
    """Links with the lowest neighbour of their ``u``, or ``u`` itself; sums per task first, so hubs are no burden.

    The tables are joined where they lie: broadcasts of every round would gather in the driver's memory.
    """
    lowest = links.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("low"))
    return links.join(lowest.hint("merge"), "u")


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every node that has a link: its smallest member.

    ``links`` has two long columns ``u`` and ``v``; direction, repeats and loops do not
    matter. Returns ``node`` and ``component``. Each round points the larger
    neighbours, then the smaller ones, of every node at the lowest of them, until
    all nodes of a component point at one; rounds grow with the logarithm of the size.
    """
    links = written(links.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(), "links")
    state = None
    while True:
        both = links.unionAll(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        larger = _lowest(both).where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v")).where("u <> v").distinct()
        smaller = _lowest(larger)
        links = written(
            smaller.select(F.col("v").alias("u"), F.col("low").alias("v")).unionAll(smaller.select("u", F.col("low").alias("v"))).where("u <> v").distinct(),
            "links",
        )
        before, state = state, links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            break
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).unionAll(
        links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    )
