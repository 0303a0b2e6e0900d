"""Connected components of a graph that is given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalframe.llm.storage import saved


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node of ``links`` (``a``, ``b``) with the smallest node that it can reach.

    Each round points every node at its smallest neighbour, follows that pointer once more, and replaces the
    ends of all links by what they point at. Nodes that aren't smaller than all their neighbours vanish, so the
    graph shrinks quickly and the number of rounds grows with the logarithm of its size. Only tables are kept and
    merged, never a list of nodes in one process.

    Returns ``node``, ``label``. Links with a null end are ignored; repeated links and loops do no harm; no links
    give no rows.
    """
    nodes = links.select("a", "b").where("a is not null and b is not null")
    edges = saved(nodes.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links")
    labels = None
    while True:
        both = edges.union(edges.select("b", "a"))
        low = both.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("node"), F.least("a", "b").alias("to"))
        low = saved(low, "pointers")
        ahead = low.select(F.col("node").alias("to"), F.col("to").alias("label"))
        step = saved(low.join(ahead.hint("merge"), "to").select("node", "label"), "pointers")
        if labels is None:
            labels = step
        else:
            later = step.select(F.col("node").alias("label"), F.col("label").alias("next"))
            labels = labels.join(later.hint("merge"), "label", "left").select("node", F.coalesce("next", "label").alias("label"))
        a = step.select(F.col("node").alias("a"), F.col("label").alias("to_a"))
        b = step.select(F.col("node").alias("b"), F.col("label").alias("to_b"))
        moved = edges.join(a.hint("merge"), "a").join(b.hint("merge"), "b").where("to_a != to_b")
        edges = saved(moved.select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b")).distinct(), "links")
        if edges.isEmpty():
            return labels
