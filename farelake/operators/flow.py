"""Zone importance in the trip flow network (PageRank over zone-to-zone trips).

Edges are zone pairs weighted by trip counts, aggregated from the trips in
one grouped count (the zone-pair space is bounded, whatever the volume).
The rank vector is then found by power iteration as DataFrame joins: each
step joins the ranks to the transition table and sums per destination.
Each step's ranks are written to the shared folder and read back, which
keeps the plan short and lets a lost executor recompute only the last step.
"""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from farelake.session import materialize

DAMPING = 0.85
TOLERANCE = 1e-14
MAX_ITERATIONS = 500


def flow_edges(trips: DataFrame) -> DataFrame:
    """``src, dst, w``: trips from zone to zone, both zones known, self-loops kept."""
    known = trips.where(F.col("PULocationID").isNotNull() & F.col("DOLocationID").isNotNull())
    return known.groupBy(F.col("PULocationID").alias("src"), F.col("DOLocationID").alias("dst")).agg(
        F.count(F.lit(1)).cast("long").alias("w")
    )


def flow_nodes(trips: DataFrame) -> DataFrame:
    """``zone``: every known pickup or drop-off zone."""
    pu = trips.select(F.col("PULocationID").alias("zone"))
    do = trips.select(F.col("DOLocationID").alias("zone"))
    return pu.union(do).where(F.col("zone").isNotNull()).distinct()


def zone_flow_rank(trips: DataFrame, damping: float = DAMPING, tolerance: float = TOLERANCE,
                   max_iterations: int = MAX_ITERATIONS) -> DataFrame:
    """Per zone: trips out, trips in and its flow rank (ranks sum to 1).

    rank(v) = (1 - d)/N + d * (sum over u of rank(u) * w(u, v) / W(u)
    + sum over zones u without outgoing trips of rank(u) / N).
    Iterates until the L1 change of the vector is below ``tolerance``.
    """
    edges = materialize(flow_edges(trips), "flow-edges")
    nodes = materialize(flow_nodes(trips), "flow-nodes")
    n = nodes.count()
    if n == 0:
        return nodes.select(
            F.col("zone").cast("long").alias("zone_id"), F.lit(0).cast("long").alias("trips_out"),
            F.lit(0).cast("long").alias("trips_in"), F.lit(0.0).alias("flow_rank"),
        )
    out_w = edges.groupBy("src").agg(F.sum("w").alias("out_weight"))
    transitions = materialize(
        edges.join(out_w, "src").select("src", "dst", (F.col("w") / F.col("out_weight")).alias("p")), "flow-transitions"
    )
    has_out = out_w.select(F.col("src").alias("zone"), F.lit(True).alias("has_out"))
    base = materialize(
        nodes.join(has_out, "zone", "left").select("zone", F.coalesce("has_out", F.lit(False)).alias("has_out")),
        "flow-nodes-out",
    )

    ranks = base.select("zone", "has_out", F.lit(1.0 / n).alias("rank"))
    dangling = base.where(~F.col("has_out")).count() / n
    for step in range(max_iterations):
        contrib = transitions.join(ranks.select(F.col("zone").alias("src"), "rank"), "src").groupBy(
            F.col("dst").alias("zone")
        ).agg(F.sum(F.col("rank") * F.col("p")).alias("c"))
        new = base.join(contrib, "zone", "left").select(
            "zone", "has_out",
            (F.lit((1.0 - damping) / n) + F.lit(damping) * (F.coalesce("c", F.lit(0.0)) + F.lit(dangling / n))).alias("rank"),
        )
        # The step's L1 change and the next dangling mass come from the same job that stores the ranks.
        stats = Observation(f"flow-step-{step}")
        new = new.join(ranks.select("zone", F.col("rank").alias("_old")), "zone").observe(
            stats,
            F.sum(F.abs(F.col("rank") - F.col("_old"))).alias("delta"),
            F.sum(F.when(~F.col("has_out"), F.col("rank"))).alias("dangling"),
        )
        ranks = materialize(new.drop("_old"), "flow-ranks")
        values = stats.get
        dangling = values.get("dangling") or 0.0
        delta = values.get("delta")
        if delta is not None and delta < tolerance:
            break
    else:
        raise RuntimeError(f"ranks have not converged to {tolerance} after {max_iterations} steps")

    trips_out = edges.groupBy(F.col("src").alias("zone")).agg(F.sum("w").alias("trips_out"))
    trips_in = edges.groupBy(F.col("dst").alias("zone")).agg(F.sum("w").alias("trips_in"))
    return (
        ranks.join(trips_out, "zone", "left").join(trips_in, "zone", "left")
        .select(
            F.col("zone").cast("long").alias("zone_id"),
            F.coalesce("trips_out", F.lit(0)).cast("long").alias("trips_out"),
            F.coalesce("trips_in", F.lit(0)).cast("long").alias("trips_in"),
            F.col("rank").alias("flow_rank"),
        )
    )
