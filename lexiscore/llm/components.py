"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexiscore.session import materialize


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """``node, component`` for every linked node; the component is its smallest node.

    Each pass gives a node the smallest label among its neighbours and then
    follows that label's own label, so chains shorten by doubling.  Labels are
    stored after every pass; only the number of changed ones reaches the driver.
    """
    pairs = F.explode(F.array(F.struct(F.col(left).alias("node"), F.col(right).alias("other")), F.struct(F.col(right).alias("node"), F.col(left).alias("other"))))
    edges = materialize(links.select(pairs.alias("edge")).select("edge.*"), "edges")
    labels = materialize(edges.groupBy("node").agg(F.min(F.least("node", "other")).alias("component")), "labels")
    while True:
        seen = edges.join(labels.withColumnRenamed("node", "other"), "other").groupBy("node").agg(F.min("component").alias("near"))
        nearest = materialize(
            labels.join(seen, "node").select("node", F.col("component").alias("old"), F.least("component", "near").alias("component")), "nearest"
        )
        jump = nearest.select(F.col("node").alias("component"), F.col("component").alias("next"))
        moved = materialize(nearest.join(jump, "component").select("node", "old", F.col("next").alias("component")), "labels")
        labels = moved.select("node", "component")
        if not moved.where("component != old").count():
            return labels
