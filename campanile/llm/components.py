"""Connected components of a link table, without gathering a component in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campanile.session import scratch_path
from campanile.sources.tables import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Map every node of ``links`` (a, b: bigint) to the smallest node it is linked with.

    Returns (node, component). Rows with a null end or with equal ends are ignored; repeated
    links do no harm. Each round hangs larger neighbours, then smaller ones, under the smallest
    neighbour of their node (large and small stars) until every component is one star around
    its smallest node. Minima are combined before they are shuffled, and every round is written
    to the checkpoint folder, so a lost executor costs one round at most.
    """
    spark = links.sparkSession

    def written(edges: DataFrame) -> tuple[DataFrame, tuple]:
        table = materialize(edges.distinct(), scratch_path(spark, "components"))
        state = table.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        return table, tuple(state)

    edges, state = written(links.where("a <> b").select(F.greatest("a", "b").alias("u"),
                                                        F.least("a", "b").alias("v")))
    while state[0]:
        both = edges.union(edges.select("v", "u"))
        smallest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        edges = (both.where("v > u").join(smallest, "u").where("v <> m")
                 .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        smallest = edges.groupBy("u").agg(F.min("v").alias("m"))
        small = edges.join(smallest, "u")
        edges, new = written(small.select(F.explode(F.array(
            F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
            .select("e.*").where("u <> v"))
        if new == state:
            break
        state = new
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        edges.select("v", "v").distinct())
