"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parkgrid.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Each linked node (``node``) with the smallest node of its component (``root``).

    ``links`` has the columns ``a`` and ``b``.  Every round first hangs a
    node's larger neighbours on its smallest neighbour, then its smaller ones,
    until the links are stars around the roots.  The number of rounds grows
    with the logarithm of the longest chain.
    """
    links = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _hang(both, larger=True)
        small = stored(_hang(large, larger=False).distinct(), "links")
        if small.exceptAll(links).isEmpty() and links.exceptAll(small).isEmpty():
            return small.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                small.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            )
        links = small


def _hang(links: DataFrame, larger: bool) -> DataFrame:
    """Link each node's larger (or smaller) neighbours to the smallest of them and itself."""
    smallest = links.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    joined = links.join(smallest, "a")
    if larger:
        kept = joined.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        # A node whose neighbours are all smaller is covered by their rows.
    else:
        kept = joined.where("b < a").select("a", "b", "low").select(
            F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("x")
        ).select("x.a", "x.b")
    return kept.where("a <> b")
