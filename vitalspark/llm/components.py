"""Connected components of a graph that is too large for one machine.

Links are rewired in rounds: in turn, every node hands its larger neighbours, and
then its smaller ones, to the least node it knows.  Each component shrinks to a
star around its least node in a few rounds.  All steps are joins and partial
aggregations, so a node with very many links is not gathered anywhere.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalspark.session import cut_lineage


def connect(links: DataFrame) -> DataFrame:
    """(id, component) for every node of ``links`` (a, b); ``component`` is the least id reached.

    Ids may have any type that Spark orders.  NULL ends, loops and repeated links are ignored.
    """
    edges = cut_lineage(_downward(links.select("a", "b")))
    before = None
    while True:
        edges = cut_lineage(_to_smaller(_to_larger(edges)))
        free_shuffle_files(edges)
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(edges.select("b", "b")).distinct()


def free_shuffle_files(table: DataFrame) -> None:
    """Have Spark delete the shuffle files that no table needs any more.

    Spark deletes them when the driver collects garbage, which a driver with little
    to do may put off for half an hour while the rounds fill the disks.
    """
    table.sparkSession.sparkContext._jvm.System.gc()


def _downward(links: DataFrame) -> DataFrame:
    """Each link once, from the larger to the smaller end."""
    return links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _to_larger(edges: DataFrame) -> DataFrame:
    """Link every node's larger neighbours to the least of the node and its neighbours."""
    both = edges.union(edges.select("b", "a"))
    least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    return _downward(both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")))


def _to_smaller(edges: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the least of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    return _downward(edges.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
                     .union(least))
