"""Artist identity groups: connected components of artist ids linked by shared names.

Ids and names form a bipartite graph. Each round propagates the smallest label
from ids to their names and back, then lets every id adopt its label's own
label (pointer jumping), which shortens long chains quickly. Rounds repeat
until no label changes; each round's labels are checkpointed to the shared
checkpoint folder, so lineage stays one round deep and a lost executor
recomputes at most one round. All work is joins and grouped minimums on the
executors; only the count of changed labels returns to the driver per round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.session import scratch_root


def connected_labels(edges: DataFrame, node: str, via: str) -> DataFrame:
    """``node, group_id``: the smallest node of each component, nodes linked through ``via``.

    Labels only ever fall, so the rounds come to an end.
    """
    scratch_root(edges.sparkSession)
    links = edges.select(F.col(node).alias("n"), F.col(via).alias("v")).distinct().checkpoint(eager=True)
    labels = links.select("n").distinct().withColumn("label", F.col("n")).checkpoint(eager=True)
    while True:
        via_min = links.join(labels, "n").groupBy("v").agg(F.min("label").alias("vl"))
        offered = links.join(via_min, "v").groupBy("n").agg(F.min("vl").alias("offer"))
        stepped = labels.join(offered, "n", "left").select(
            "n", F.least("label", F.coalesce("offer", "label")).alias("label")
        )
        parent = stepped.select(F.col("n").alias("p"), F.col("label").alias("plabel"))
        jumped = stepped.join(parent, stepped["label"] == parent["p"], "left").select(
            "n", F.least("label", F.coalesce("plabel", "label")).alias("label")
        ).checkpoint(eager=True)
        changed = (
            jumped.alias("a").join(labels.alias("b"), "n")
            .where(F.col("a.label") != F.col("b.label")).limit(1).count()
        )
        labels = jumped
        if changed == 0:
            return labels.select(F.col("n").alias(node), F.col("label").alias("group_id"))


def artist_identity_groups(songs: DataFrame) -> DataFrame:
    """``artist_id, group_id`` for every artist id with a name; ids sharing a name are one group."""
    edges = songs.where(F.col("artist_id").isNotNull() & F.col("artist_name").isNotNull())
    return connected_labels(edges, "artist_id", "artist_name")
