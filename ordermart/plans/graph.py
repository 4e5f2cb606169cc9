"""Connected components of a bipartite graph of ids and shared values.

Min-label propagation: every id starts with its own label; each round a value takes the
smallest label of its ids and each id the smallest label of its values. Both steps are
group-bys (combined on the map side, so a value shared by very many ids is no problem).
Then each id also takes the label that its label has, so that labels skip ahead and long
chains settle in few rounds. Rounds stop when no label changes; each round's labels are checkpointed in the shared
checkpoint folder so the plan does not grow with the number of rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.session import cut_lineage


def connected_components(nodes: DataFrame, edges: DataFrame, node: str, value: str) -> DataFrame:
    """(node, component_id, component_size) where component_id is the smallest node
    reachable through shared values. ``edges`` holds (node, value) pairs."""
    links = edges.select(node, value).where(F.col(value).isNotNull()).distinct()
    labels = cut_lineage(nodes.select(node).distinct().withColumn("label", F.col(node)))
    changed = True
    while changed:
        by_value = (links.join(labels, node).groupBy(value)
                    .agg(F.min("label").alias("value_label")))
        offered = (links.join(by_value, value).groupBy(node)
                   .agg(F.min("value_label").alias("offered")))
        taken = cut_lineage(labels.join(offered, node, "left").select(
            node, F.least("label", F.coalesce("offered", "label")).alias("label"),
            F.coalesce(F.col("offered") < F.col("label"), F.lit(False)).alias("_changed")))
        changed = not taken.where("_changed").isEmpty()
        if changed:
            # Labels of labels: only ids that others are labelled with matter here.
            ahead = taken.select(F.col(node).alias("label"), F.col("label").alias("_next")).where("label <> _next")
            labels = cut_lineage(taken.drop("_changed").join(ahead, "label", "left")
                                 .select(node, F.coalesce("_next", "label").alias("label")))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return (labels.join(sizes, "label")
            .select(node, F.col("label").alias("component_id"), "component_size"))
