"""Connected components of a link table, as rounds of joins over stored links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwise.session import materialize


def _star(links: DataFrame, both_ways: bool) -> DataFrame:
    """Tie the neighbours of every node to the smallest node among them.

    ``links`` holds (node, to) with ``to`` < ``node``. With ``both_ways`` the
    larger neighbours move, otherwise the smaller ones and the node itself.
    The smallest neighbour is a partially aggregated minimum that is joined
    back, so no node's neighbours have to fit in one task.
    """
    around = links.unionByName(links.select(F.col("to").alias("node"), F.col("node").alias("to"))) if both_ways else links
    least = around.groupBy("node").agg(F.least(F.min("to"), F.col("node")).alias("least"))
    tied = around.join(least, "node")
    if both_ways:
        moved = tied.filter("to > node").select(F.col("to").alias("node"), F.col("least").alias("to"))
    else:
        moved = (tied.select(F.col("to").alias("node"), F.col("least").alias("to"))
                 .unionByName(least.select("node", F.col("least").alias("to"))))
    return moved.filter("node > to").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) of every linked node but the roots; a root is its component's smallest node.

    ``links`` has two columns of one orderable type; links of a node to itself,
    null ends and repeated links are ignored. An empty table gives no rows. The
    rounds stop when a round changes nothing, about log(longest chain) of them.
    """
    a, b = links.columns
    links = (links.dropna().select(F.greatest(a, b).alias("node"), F.least(a, b).alias("to"))
             .filter("node > to").distinct())
    links, before = materialize(links), None
    while True:
        size, check = links.agg(F.count("*"), F.sum(F.xxhash64("node", "to") % 1_000_000_007)).first()
        if not size or (size, check) == before:
            return links.withColumnRenamed("to", "root")
        before = (size, check)
        links = materialize(_star(_star(links, both_ways=True), both_ways=False))
