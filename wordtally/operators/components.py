"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtally.session import checkpoint_root


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)``: every node of ``links (a, b)`` with the smallest node it is connected to.

    Alternates the large-star and small-star steps: each node links its larger
    neighbours, then its smaller ones, to the smallest neighbour it knows.  A
    chain shrinks to a star in a number of rounds that grows with the
    logarithm of its length, and the loop ends only when no link changes.
    A node with very many neighbours is one aggregated row joined back to its
    links, so no neighbourhood is gathered in one place.  Links to null and
    from a node to itself are ignored.
    """
    checkpoint_root(links.sparkSession)

    def checked(df: DataFrame) -> tuple[DataFrame, tuple]:
        df = df.where(F.col("u") != F.col("v")).distinct().checkpoint(eager=True)
        return df, tuple(df.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first())

    now, state = checked(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                         .where(links["a"].isNotNull() & links["b"].isNotNull()))
    while state[0]:
        both = now.unionByName(now.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(least, "u").where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = large.where(F.col("u") != F.col("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(
            least.withColumnRenamed("m", "v"))
        before = state
        now, state = checked(small)
        if state == before:
            break
    roots = now.select(F.col("v").alias("node")).distinct().withColumn("component", F.col("node"))
    return now.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)
