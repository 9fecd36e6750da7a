"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunekiln.llm.tables import save


def components(links: DataFrame) -> DataFrame:
    """(``node``, ``component``) for every node of the links (``a``, ``b``,
    both long and not null); the component is its smallest node.

    Alternates large-star and small-star steps (Kiveris et al., 2014), which
    turn every component into a star around its smallest node. Minima are
    combined before each shuffle, and the number of links never grows, so a
    node with very many neighbours stays cheap.
    """
    edges = save(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                 .where("a <> b").distinct(), "links")
    seen = None
    while True:
        # Large star: larger neighbours of b move to the smallest node around b.
        around = edges.union(edges.select("b", "a")).groupBy(F.col("a").alias("centre")).agg(
            F.min("b").alias("low"))
        around = save(around.withColumn("low", F.least("centre", "low")), "stars")
        edges = save(edges.join(around, F.col("b") == F.col("centre"))
                     .select("a", F.col("low").alias("b")).distinct(), "links")
        # Small star: a and its smaller neighbours move to the smallest of them.
        least = save(edges.groupBy(F.col("a").alias("centre")).agg(F.min("b").alias("low")), "stars")
        moved = edges.join(least, F.col("a") == F.col("centre")).where("b <> low").select("b", "low")
        edges = save(moved.union(least).toDF("a", "b").distinct(), "links")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % (1 << 31))).first()
        if state == seen:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct())
        seen = state
