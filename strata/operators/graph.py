"""Connected components by contraction, in rounds that grow with the logarithm of the longest chain.

In each round every node points to its smallest neighbour if that is smaller than itself. The
pointers form trees; following them twice as far each time reaches the roots in a few steps. Links
are then rewritten between roots, links inside a tree vanish, and the next round works on what is
left. Pointers only lead to smaller nodes, so the last root is the smallest node of its component.

Groups never become pairs: members of a group are linked to its smallest member. Tables are written
to the shared checkpoint folder between steps, which cuts the lineage; joins read them from there,
so adaptive execution can split a node or group that holds much of the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.session import checkpoint_dir


def link_components(links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node of its component.

    ``links`` has two columns of node ids, in any direction and with repeats; rows with a NULL and
    links of a node to itself say nothing. Returns ``node``, ``component`` for all other nodes.
    """
    checkpoint_dir(links.sparkSession)
    links = links.toDF("a", "b").where("a <> b")
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    labels = None
    while not links.isEmpty():
        ends = links.groupBy("a").agg(F.min("b").alias("root"))
        pointers = (links.select(F.col("b").alias("a")).distinct().join(ends.select("a"), "a", "left_anti")
                    .select("a", F.col("a").alias("root")).unionByName(ends).toDF("node", "root").checkpoint())
        moving = True
        while moving:  # follow the pointers of pointers
            ahead = pointers.toDF("root", "next")
            jumped = pointers.join(ahead, "root").select("node", F.col("next").alias("root"), (F.col("next") < F.col("root")).alias("moved")).checkpoint()
            moving = not jumped.where("moved").isEmpty()
            pointers = jumped.drop("moved")
        links = (links.join(pointers.toDF("a", "ra"), "a").join(pointers.toDF("b", "rb"), "b").where("ra <> rb")
                 .select(F.greatest("ra", "rb").alias("a"), F.least("ra", "rb").alias("b")).distinct().checkpoint())
        if labels is None:
            labels = pointers.toDF("node", "component")
        else:
            labels = (labels.join(pointers.toDF("component", "root"), "component", "left")
                      .select("node", F.coalesce("root", "component").alias("component")).checkpoint())
    return labels if labels is not None else links.toDF("node", "component")


def connected_components(nodes: DataFrame, memberships: DataFrame) -> DataFrame:
    """Label every node with the smallest node id of its component.

    ``nodes`` has one column ``node`` (distinct, non-NULL, orderable);
    ``memberships`` has columns ``node`` and ``group`` (any non-NULL value).
    Returns ``node``, ``component``.
    """
    checkpoint_dir(nodes.sparkSession)
    members = memberships.filter(F.col("group").isNotNull()).select("node", "group").distinct().checkpoint()
    smallest = members.groupBy("group").agg(F.min("node").alias("smallest")).checkpoint()
    found = link_components(members.join(smallest, "group").select("node", "smallest"))
    return nodes.join(found, "node", "left").select("node", F.coalesce("component", "node").alias("component"))
