"""Connected components by iterated minimum labels.

Every vertex starts with its own id as label; each round, each vertex takes
the least label among itself and its neighbours, and then the label of that
label (pointer jumping).  Labels only decrease and always name a vertex of the
same component, so they settle on the least id of each component, in far
fewer rounds than the longest shortest path on long chains.  A round is a join of the edges with the labels and a
``min`` aggregation (combined map-side); the lineage is cut after every round
by storing the labels, so a lost executor recomputes one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citypulse.session import scratch_table



def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """``vertices(id)`` and undirected ``edges(src, dst)`` to ``(id, component)``,
    the component being the least id in it."""
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    both = scratch_table(both.where(F.col("src") != F.col("dst")).distinct(), "links")
    labels = scratch_table(vertices.select("id", F.col("id").alias("label")).distinct(), "labels")
    while True:
        offers = both.join(labels.withColumnRenamed("id", "src"), "src").groupBy(F.col("dst").alias("id")).agg(
            F.min("label").alias("offer")
        )
        labels = _lowered(labels, offers, "id")
        if labels.where("changed").isEmpty():
            return labels.select("id", F.col("label").alias("component"))
        labels = labels.drop("changed")


def _lowered(labels: DataFrame, offers: DataFrame, key: str) -> DataFrame:
    """Each ``key`` takes the least of its label, its offer and the label of
    that result (pointer jumping: a label is always an id of the same
    component, so its own label is too, and following it lets labels travel
    many steps per round).  ``changed`` marks keys whose label went down.
    The result is stored, so a round's lineage ends there and the
    change test reads the stored rows."""
    offered = labels.join(offers, key, "left").select(
        key, F.col("label").alias("_old"), F.least("label", F.coalesce("offer", "label")).alias("_new")
    )
    hops = labels.select(F.col(key).alias("_new"), F.col("label").alias("_hop"))
    jumped = offered.join(hops, "_new", "left").select(
        key, "_old", F.least("_new", F.coalesce("_hop", "_new")).alias("label")
    )
    return scratch_table(jumped.select(key, "label", (F.col("label") < F.col("_old")).alias("changed")), "labels")


def bipartite_components(memberships: DataFrame) -> DataFrame:
    """Components of members linked through shared groups.

    ``memberships(member, grp)`` says a member belongs to a group; two members
    of one group are linked.  No member pairs are listed: each round every
    group takes the least label of its members and every member the least
    label of its groups.  Returns ``(member, component)``, the least member.
    """
    m = scratch_table(memberships.select("member", "grp").distinct(), "memberships")
    labels = scratch_table(m.select("member").distinct().select("member", F.col("member").alias("label")), "labels")
    while True:
        group_labels = m.join(labels, "member").groupBy("grp").agg(F.min("label").alias("glabel"))
        offers = m.join(group_labels, "grp").groupBy("member").agg(F.min("glabel").alias("offer"))
        labels = _lowered(labels, offers, "member")
        if labels.where("changed").isEmpty():
            return labels.select("member", F.col("label").alias("component"))
        labels = labels.drop("changed")
