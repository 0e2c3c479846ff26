"""Connected components of a link table that never leaves the executors."""

from pyspark.sql import DataFrame, functions as F

from farelake.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from every linked node: (node, component).

    ``links`` has columns ``a`` and ``b``.  Each step hooks every node's larger
    neighbours onto its smallest neighbour and so keeps a component's size while
    its depth halves (alternating large and small stars); steps end when the
    links form stars.  Every step is written to the shared folder, so a lost
    executor never repeats earlier ones.
    """
    edges = _distinct(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b"))
    edges = materialize(edges, "links")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _star(both, F.col("b") > F.col("a"))
        edges = materialize(_star(large, F.lit(True)), "links")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        before = state


def _distinct(edges: DataFrame) -> DataFrame:
    return edges.select("a", "b").distinct()


def _star(edges: DataFrame, moved) -> DataFrame:
    """Link the neighbours that ``moved`` selects, and the node itself, to its smallest neighbour."""
    least = edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    joined = edges.join(least, "a")
    hooked = joined.where(moved).select(F.col("b").alias("a"), F.col("least").alias("b"))
    own = least.select("a", F.col("least").alias("b"))
    return _distinct(hooked.unionByName(own).where("a != b"))
