"""Connected components of a link table, by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.workspace import new_folder


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every end of a link ``a``, ``b``.

    Each round takes over the smallest label among the neighbours and then that label's own,
    so the number of rounds grows with the logarithm of a component's width in practice.
    """
    spark = links.sparkSession

    def kept(df: DataFrame) -> DataFrame:
        at = new_folder(spark, "components")
        df.write.parquet(at)
        return spark.read.parquet(at)

    both = kept(links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct())
    labels = kept(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.min("a")).alias("component")))
    while True:
        nearest = both.join(labels.select(F.col("node").alias("b"), "component"), "b").groupBy(
            F.col("a").alias("node")).agg(F.min("component").alias("near"))
        lower = kept(labels.join(nearest, "node").select(
            "node", F.col("component").alias("was"), F.least("component", "near").alias("component")))
        if not lower.where("was != component").head(1):
            return labels
        jump = lower.select(F.col("node").alias("component"), F.col("component").alias("beyond"))
        labels = kept(lower.join(jump, "component", "left").select(
            "node", F.least("component", F.coalesce("beyond", "component")).alias("component")))
