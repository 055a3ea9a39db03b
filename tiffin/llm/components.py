"""Connected components of a graph that is far larger than one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.storage import snapshot


def smallest_reachable(links: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """The smallest node that each node of an undirected graph can reach.

    `links` has one row per link between two bigint nodes. Returns `node` and
    `root`, one row for each node that is larger than its root; roots and nodes
    without links have no row.

    Every step hangs the neighbours of a node onto the smallest of them, first
    the larger neighbours and then the smaller ones, which keeps components
    whole and flattens them into stars. It ends when a step changes nothing;
    the number of steps grows with the logarithm of the longest chain. Each
    step is written to the shared folder, so a lost executor costs one step.
    """
    edges = snapshot(
        links.where(f"{left} <> {right}")
        .select(F.greatest(left, right).alias("node"), F.least(left, right).alias("root"))
        .distinct()
    )
    state = None
    while True:
        edges = snapshot(_hang_smaller(_hang_larger(edges)))
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root")), F.sum(F.xxhash64("node", "root") % 1000003)).first()
        if now == state:
            return edges
        state = now


def _hang_larger(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the least node of its neighbourhood."""
    both = edges.unionByName(edges.selectExpr("root as node", "node as root"))
    least = both.groupBy("node").agg(F.least(F.min("root"), F.first("node")).alias("least"))
    return (
        edges.selectExpr("root as node", "node as larger")
        .join(least, "node")
        .selectExpr("larger as node", "least as root")
        .distinct()
    )


def _hang_smaller(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the least of these."""
    least = edges.groupBy("node").agg(F.min("root").alias("least"))
    return (
        edges.join(least, "node")
        .select(F.explode(F.array("node", "root")).alias("node"), F.col("least").alias("root"))
        .where("node <> root")
        .distinct()
    )
