"""Connected components of a graph whose links stay distributed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from anomark.session import cut_lineage


def _stars(links: DataFrame, upward: bool) -> DataFrame:
    """Re-attach neighbours to the smallest node around them.

    Upward, every node hands its larger neighbours to the smallest node it
    knows; otherwise it hands over itself and its smaller neighbours. The
    minimum is combined before the shuffle and written, so that the join with a
    node of very many links can be split or broadcast.
    """
    if upward:
        links = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = cut_lineage(links.groupBy("a").agg(F.min("b").alias("b"))
                        .select("a", F.least("a", "b").alias("root")))
    met = links.join(least, "a")
    if upward:
        moved = met.where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
    else:
        moved = met.select(F.col("b").alias("a"), F.col("root").alias("b")).unionByName(
            least.select("a", F.col("root").alias("b")))
    return moved.where("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable node of every linked node, as (``node``, ``root``).

    ``links`` has two long columns, ``a`` and ``b``. Alternating star
    operations reach stars in a number of rounds that grows with the logarithm
    of the component size; nodes that are roots or have no link get no row.
    """
    def state(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % (1 << 40))).first())

    links = cut_lineage(links.where("a <> b").distinct())
    before = state(links)
    while before[0]:
        links = cut_lineage(_stars(_stars(links, upward=True), upward=False))
        after = state(links)
        if after == before:
            break
        before = after
    return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
