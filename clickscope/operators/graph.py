"""Connected components of a two-sided graph (visitors and addresses), by label propagation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickscope.session import cut_lineage


def bipartite_components(
    edges: DataFrame,
    left: str,
    right: str,
    label: str = "component",
) -> DataFrame:
    """Label every ``left`` node with the smallest ``left`` value of its component.

    ``edges`` holds one row per link between a ``left`` node and a ``right``
    node (for example a visitor and an address). Each round:

    1. every right node takes the smallest label of its left neighbours, and
       every left node the smallest label offered by its right neighbours;
    2. every left node jumps to the label of its label (labels are left nodes
       of the same component), which halves the length of label chains.

    Both moves are grouped minimums or one-row-per-node lookups, and Spark
    combines the minimums map-side, so an address shared by millions of
    visitors is reduced before it is shuffled. Rounds stop when no label
    changes; thanks to the jumps their number grows with the logarithm of the
    graph's diameter. Each round's labels are checkpointed, which keeps plans
    short and lets a lost executor resume from the last round.

    Returns ``(left, label)`` for every left node that has an edge.
    """
    links = cut_lineage(edges.select(F.col(left).alias("l"), F.col(right).alias("r")).distinct())
    labels = cut_lineage(links.select("l").distinct().withColumn("lab", F.col("l")))

    while True:
        # Written before the next join: adaptive execution splits a heavy right node between
        # tasks only where neither side of the join is itself the result of grouping by it.
        right_labels = cut_lineage(
            links.join(labels, on="l", how="inner").groupBy("r").agg(F.min("lab").alias("rlab"))
        )
        offered = links.join(right_labels, on="r", how="inner").groupBy("l").agg(F.min("rlab").alias("offer"))
        spread = cut_lineage(
            labels.join(offered, on="l", how="left").select(
                "l", "lab", F.least("lab", F.coalesce("offer", "lab")).alias("new")
            )
        )
        targets = spread.select(F.col("l").alias("new"), F.col("new").alias("jump"))
        jumped = spread.join(targets, on="new", how="left").select(
            "l", F.least("new", F.coalesce("jump", "new")).alias("new"), "lab"
        )
        updated = cut_lineage(
            jumped.select("l", F.col("new").alias("lab"), (F.col("new") < F.col("lab")).alias("moved"))
        )
        labels = updated.drop("moved")
        if updated.where(F.col("moved")).limit(1).count() == 0:
            break
    return labels.select(F.col("l").alias(left), F.col("lab").alias(label))
