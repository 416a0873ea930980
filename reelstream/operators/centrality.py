"""PageRank-style centrality of the members of overlapping groups.

Each member's score is split equally among its groups, and each group's total is split equally
among its members. The scores solve ``score = (1 - damping) + damping * received``.
Scores propagate along membership edges, so member pairs are never materialized.

This random walk is reversible, so the system's eigenvalues lie in ``[1 - damping, 1]``.
Chebyshev iteration uses this to converge in a fifth as many steps as power iteration, with no
global sums between steps (Saad, "Iterative Methods for Sparse Linear Systems", section 12.3).
"""

from collections.abc import Callable
from itertools import count
from math import ceil, log, sqrt

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
    zeroifnull,
)

from reelstream.frames import cached
from reelstream.sources.files import WorkFolder
from reelstream.sources.tables import replace_table_with_count, replace_table

# Joins the cached membership edges with each member's current per-group ``share``.
PropagateFn = Callable[[DataFrame, DataFrame], DataFrame]

# Floating-point error prevents the residual from guaranteeing a tighter tolerance.
_MIN_TOLERANCE = 1e-10


def membership_centrality(
    memberships: DataFrame,
    *,
    damping: float = 0.85,
    tolerance: float = 5e-7,
    max_broadcast_members: int = 2_000_000,
    groups_per_shard: int = 100_000,
) -> DataFrame:
    """Compute centrality from distinct ``(group, member)`` rows as ``(member, groups, score)``.

    Iterates until the residual guarantees that every score's relative error is within
    ``tolerance``. Broadcasts go through the driver, so scores are broadcast only if the member
    count times the expected iterations is at most ``max_broadcast_members``. Otherwise a shuffle
    join is used, with high-degree members split into shards. Each group's members must fit in
    one task, which holds for any member list stored in a single row.
    """
    if not 0 < damping < 1 or tolerance < _MIN_TOLERANCE:
        raise ValueError(
            f"need 0 < damping < 1 and a tolerance of at least {_MIN_TOLERANCE}"
        )
    work_dir = WorkFolder(memberships.sparkSession, "centrality")
    initial_state = memberships.groupBy("member").agg(
        F.count("*").alias("groups"),
        lit(1.0).alias("score"),
        lit(0.0).alias("move"),
        lit(None).cast("double").alias("gain"),
    )
    state, num_members = replace_table_with_count(
        initial_state, work_dir.path, "members"
    )
    error_reduction_factor = (1 + sqrt(1 - damping)) / (1 - sqrt(1 - damping))
    expected_iterations = max(ceil(-log(tolerance, error_reduction_factor)), 1)
    if num_members * expected_iterations <= max_broadcast_members:
        partitioned, propagate = _partition_by_group(memberships)
    else:
        partitioned, propagate = _partition_by_member_shard(
            memberships, state, groups_per_shard
        )

    with cached(partitioned) as edges:
        # Materialize the cache first; Spark does not use its partitioning until then.
        edges.count()
        for iteration in count():
            residuals = _with_residual(state, edges, propagate, damping)
            residuals, error = _checkpoint_with_error_bound(
                residuals, work_dir, iteration, damping
            )
            if error <= tolerance:
                return residuals.select("member", "groups", "score")
            state = _apply_chebyshev_step(residuals, damping)


def _partition_by_group(memberships: DataFrame) -> tuple[DataFrame, PropagateFn]:
    def propagate(edges: DataFrame, scores: DataFrame) -> DataFrame:
        return edges.join(broadcast(scores), "member")

    return memberships.repartition("group").sortWithinPartitions("group"), propagate


def _partition_by_member_shard(
    memberships: DataFrame, members: DataFrame, groups_per_shard: int
) -> tuple[DataFrame, PropagateFn]:
    num_shards = F.ceil(col("groups") / groups_per_shard)
    join_keys = ["member", "shard"]

    def propagate(edges: DataFrame, scores: DataFrame) -> DataFrame:
        replicated = scores.withColumn(
            "shard", explode(sequence(lit(0), num_shards - 1))
        )
        return edges.join(replicated.hint("merge"), join_keys)

    sharded = memberships.join(members.filter(num_shards > 1), "member", "left").select(
        "group",
        "member",
        zeroifnull(pmod(xxhash64("group"), num_shards)).alias("shard"),
    )
    return sharded.repartition(*join_keys).sortWithinPartitions(join_keys), propagate


def _with_residual(
    state: DataFrame, edges: DataFrame, propagate: PropagateFn, damping: float
) -> DataFrame:
    """Propagate scores once and add ``residual``, the propagated score minus the current one.

    Only one value is sent along each edge. The rest of the state is joined back per member.
    """
    shares = state.select(
        "member", "groups", (col("score") / col("groups")).alias("share")
    )
    propagated_scores = (
        propagate(edges, shares)
        .withColumn("received", avg("share").over(Window.partitionBy("group")))
        .groupBy("member")
        .agg((1 - damping + damping * F.sum("received")).alias("due"))
    )
    residual = (col("due") - col("score")).alias("residual")
    joined = state.join(propagated_scores.hint("merge"), "member")
    return joined.select("member", "groups", "score", "move", "gain", residual)


def _apply_chebyshev_step(state: DataFrame, damping: float) -> DataFrame:
    """Apply one Chebyshev step. ``gain`` is a column so that iterations reuse generated code."""
    centre = 1 - damping / 2
    residual = col("residual")
    is_first = col("gain").isNull()
    momentum = col("gain") * (damping / 4) ** 2
    gain = when(is_first, 2 / centre).otherwise(1 / (centre - momentum))
    accelerated_delta = gain * (momentum * col("move") + residual)
    delta = when(is_first, residual / centre).otherwise(accelerated_delta)
    return state.withColumns(
        {"score": col("score") + delta, "move": delta, "gain": gain}
    )


def _checkpoint_with_error_bound(
    state: DataFrame, work_dir: WorkFolder, iteration: int, damping: float
) -> tuple[DataFrame, float]:
    """Checkpoint the state to truncate lineage, bounding the relative error in the same pass.

    The transition matrix is non-negative and preserves the vector of group counts. The error is
    therefore bounded both by ``max |residual|`` times the true score and by
    ``max |residual / groups|`` times the member's group count, each divided by ``1 - damping``.
    """
    residual = F.abs("residual")
    groups = col("groups")
    observation = Observation()
    groups_per_score = groups / greatest("score", lit(1 - damping))
    bound = least(F.max(residual), F.max(residual / groups) * F.max(groups_per_score))
    observed = state.observe(observation, zeroifnull(bound).alias("bound"))
    checkpointed = replace_table(observed, work_dir.path, f"scores-{iteration % 2}")
    return checkpointed, observation.get["bound"] / (1 - damping)
