"""Iterative algorithms on undirected graphs, implemented with joins and aggregations.

`edges` has the columns `source` and `target`. If it also has a `weight` column, each edge is listed in both
directions. State is checkpointed to shared storage between iterations, so recovering from executor loss is cheap.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    max_by,
    octet_length,
    pmod,
    posexplode,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)

from starledger.functions import total
from starledger.operators.joins import skew_aware_join
from starledger.sources.scratch import Workspace, set_aside

# PageRank broadcasts the node state if its estimated size is within this threshold. Otherwise it uses a
# shuffle join and salts the edges of high-degree nodes into chunks that run in different tasks.
BROADCAST_BYTES = 32 * 1024 * 1024
EDGES_PER_CHUNK = 100_000

_STATE_BYTES_PER_NODE = 80
_STEPS_PER_CHECKPOINT = 6


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` with its `component`, the minimum node ID in it. The minimum nodes themselves are omitted.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014). Path lengths shrink geometrically, and the number of edges never grows.
    """
    source = col("source")
    target = col("target")
    min_node = col("smallest")

    def with_min_neighbour(df: DataFrame, neighbours: DataFrame) -> DataFrame:
        return skew_aware_join(
            df,
            neighbours.groupBy("source").agg(
                least(source, F.min(target)).alias("smallest")
            ),
            "source",
        )

    oriented = edges.select(
        greatest(source, target).alias("source"), least(source, target).alias("target")
    )
    with Workspace(edges.sparkSession) as workspace:
        oriented = workspace.keep(oriented.filter(source != target).distinct())
        while not _is_star_forest(oriented):
            reversed_edges = oriented.select(
                target.alias("source"), source.alias("target")
            )
            large_star = with_min_neighbour(
                reversed_edges, reversed_edges.union(oriented)
            )
            large_star = workspace.supersede(
                oriented,
                large_star.select(
                    target.alias("source"), min_node.alias("target")
                ).distinct(),
            )
            small_star = with_min_neighbour(large_star, large_star).select(
                explode(array(source, target)).alias("source"), min_node.alias("target")
            )
            oriented = workspace.supersede(
                large_star, small_star.filter(source != target).distinct()
            )
        return set_aside(oriented.toDF("node", "component"))


def page_rank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 0.001,
    broadcast_bytes: int = BROADCAST_BYTES,
    edges_per_piece: int = EDGES_PER_CHUNK,
) -> DataFrame:
    """Compute weighted PageRank to a relative `tolerance` and return `node`, `degree` and `rank`.

    The ranks are proportional to the solution of v = 1 + damping * P v, where P is the transition matrix. This
    form needs no global sum per iteration and no special handling of isolated nodes. If every node's residual is
    at most e, every value's relative error is also at most e, which gives the convergence criterion.
    """
    if not 0 <= damping < 1 or tolerance <= 0:
        raise ValueError(
            "damping must lie in [0, 1) and the tolerance must be positive"
        )
    with Workspace(edges.sparkSession) as workspace:
        return set_aside(
            _page_rank(
                workspace,
                nodes,
                edges,
                damping,
                tolerance,
                broadcast_bytes,
                edges_per_piece,
            )
        )


def _page_rank(
    workspace: Workspace,
    nodes: DataFrame,
    edges: DataFrame,
    damping: float,
    tolerance: float,
    broadcast_bytes: int,
    edges_per_piece: int,
) -> DataFrame:
    self_loops = nodes.select(
        col("node").alias("source"), col("node").alias("target"), lit(0).alias("weight")
    )
    all_edges = workspace.keep(
        edges.unionByName(self_loops).withColumnRenamed("source", "node")
    )
    node_stats = workspace.keep(
        all_edges.groupBy("node").agg(
            (count("*") - 1).alias("degree"), F.sum("weight").alias("strength")
        )
    )
    connected_count, total_strength, state_bytes = node_stats.agg(
        count_if(col("degree") > 0),
        total("strength"),
        total(octet_length(col("node").cast("string")) + _STATE_BYTES_PER_NODE),
    ).first()
    max_salt = floor(col("degree") / edges_per_piece)
    transitions = all_edges.join(node_stats, "node").select(
        "node",
        pmod(xxhash64("target"), max_salt + 1).alias("piece"),
        "target",
        coalesce(try_divide("weight", "strength"), lit(0.0)).alias("share"),
    )
    use_broadcast = state_bytes <= broadcast_bytes
    transitions = (
        transitions if use_broadcast else transitions.repartition("node", "piece")
    ).persist()

    def join_to_edges(state: DataFrame) -> DataFrame:
        """Join the node state to the cached edges. Only the state is broadcast or shuffled in each iteration."""
        if use_broadcast:
            return transitions.join(broadcast(state), "node")
        salted_state = state.withColumn("piece", explode(sequence(lit(0), max_salt)))
        return transitions.join(salted_state.hint("shuffle_hash"), ["node", "piece"])

    agg_exprs = _next_rank_aggregations(damping)
    state = node_stats.withColumns(
        {
            "value": 1
            + col("strength")
            * (damping / (1 - damping) * connected_count / max(total_strength, 1)),
            "earlier": lit(None).cast("double"),
            "momentum": lit(2.0),
        }
    )
    try:
        while True:
            previous_state = state
            for _ in range(_STEPS_PER_CHECKPOINT):
                state = (
                    join_to_edges(state)
                    .groupBy("target")
                    .agg(*agg_exprs)
                    .withColumnRenamed("target", "node")
                )
            state = workspace.supersede(previous_state, state)
            max_residual, rank_sum = state.agg(
                F.max(F.abs(col("implied") - col("earlier"))), F.sum("implied")
            ).first()
            if max_residual is None or max_residual <= tolerance / (2 + tolerance):
                return state.select(
                    "node", "degree", (col("implied") / rank_sum).alias("rank")
                )
    finally:
        transitions.unpersist()


def _next_rank_aggregations(damping: float) -> list[Column]:
    """Return the aggregate expressions that compute a node's next state from its incoming edges.

    Chebyshev acceleration makes the iteration converge about three times as fast on an undirected graph.
    """

    def from_self_loop(column: str) -> Column:
        """Read a column of the node's own state from its zero-weight self-loop, which exists only to carry it."""
        return F.max(when(col("node") == col("target"), col(column)))

    propagated = 1 + damping * F.sum(col("value") * col("share"))
    momentum = from_self_loop("momentum")
    return [
        from_self_loop("degree").alias("degree"),
        coalesce(
            momentum * propagated + (1 - momentum) * from_self_loop("earlier"),
            propagated,
        ).alias("value"),
        from_self_loop("value").alias("earlier"),
        propagated.alias("implied"),
        (1 / (1 - damping**2 * momentum / 4)).alias("momentum"),
    ]


def detect_communities(edges: DataFrame, min_gain: float = 0.005) -> DataFrame:
    """Return `node` and `community` for every node with an edge, greedily optimizing modularity.

    Uses the Louvain method of Blondel et al. (2008) with synchronous moves: nodes move to the neighbouring
    community with the highest gain while modularity improves by at least `min_gain`. Communities are then
    aggregated into the nodes of a smaller graph, and this repeats until a whole level gains less than `min_gain`.
    """
    with Workspace(edges.sparkSession) as workspace:
        edges = workspace.keep(edges)
        total_weight = edges.agg(F.sum("weight")).first()[0]
        members = workspace.keep(
            edges.select(
                col("source").alias("member"), col("source").alias("node")
            ).distinct()
        )
        modularity = _compute_modularity(edges, total_weight) if total_weight else None
        while total_weight:
            previous_modularity = modularity
            labels, community_edges, modularity = _move_nodes(
                workspace, edges, total_weight, modularity, min_gain
            )
            reassigned = members.join(labels, "node").select(
                "member", col("community").alias("node")
            )
            members = workspace.supersede(members, reassigned)
            if modularity - previous_modularity < min_gain:
                break
            workspace.release(edges, labels)
            edges = community_edges
        return set_aside(members.toDF("node", "community"))


def _move_nodes(
    workspace: Workspace,
    edges: DataFrame,
    total_weight: float,
    modularity: float,
    min_gain: float,
) -> tuple[DataFrame, DataFrame, float]:
    """Run the Louvain local-moving phase until the modularity gain falls below `min_gain`.

    Returns each node's `community`, the aggregated community graph and its modularity. Passes alternate between
    moves to higher-volume and lower-volume communities, so two nodes never swap communities in the same pass.
    """
    state = edges.groupBy(col("source").alias("node")).agg(
        F.sum("weight").cast("double").alias("strength")
    )
    state = workspace.keep(state.withColumn("community", col("node")))
    community_edges = edges.alias("unmoved")
    while True:
        candidate = workspace.keep(
            _reassign_communities(edges, state, total_weight, to_heavier=True)
        )
        candidate = workspace.supersede(
            candidate,
            _reassign_communities(edges, candidate, total_weight, to_heavier=False),
        )
        labels = candidate.select("node", "community")
        candidate_edges = workspace.keep(
            edges.join(labels.toDF("source", "from"), "source")
            .join(labels.toDF("target", "to"), "target")
            .groupBy(col("from").alias("source"), col("to").alias("target"))
            .agg(F.sum("weight").alias("weight"))
        )
        gain = _compute_modularity(candidate_edges, total_weight) - modularity
        if gain > 0:
            workspace.release(state, community_edges)
            state = candidate
            community_edges = candidate_edges
            modularity = modularity + gain
        if gain < min_gain:
            return state, community_edges, modularity


def _reassign_communities(
    edges: DataFrame, state: DataFrame, total_weight: float, to_heavier: bool
) -> DataFrame:
    node = col("node")
    community = col("community")
    candidate = col("option")
    candidate_weights = (
        edges.filter(col("source") != col("target"))
        .join(state.select(node.alias("target"), community.alias("option")), "target")
        .select(col("source").alias("node"), "option", "weight")
        .union(state.select("node", "community", lit(0)))
        .groupBy("node", "option")
        .agg(F.sum("weight").alias("pull"))
    )
    volumes = state.groupBy(community.alias("option")).agg(
        F.sum("strength").alias("volume")
    )
    is_current = candidate == community
    volume_without_node = col("volume") - when(is_current, col("strength")).otherwise(0)
    gain = col("pull") - col("strength") * volume_without_node / total_weight
    sort_key = struct("volume", "option")
    best = max_by(sort_key, struct(gain, is_current, candidate))
    current = F.max(when(is_current, sort_key))
    can_move = best > current if to_heavier else best < current
    return (
        skew_aware_join(candidate_weights, volumes, "option")
        .join(state, "node")
        .groupBy("node", "strength")
        .agg(when(can_move, best).otherwise(current)["option"].alias("community"))
    )


def _compute_modularity(edges: DataFrame, total_weight: float) -> float:
    """Compute modularity from a graph whose nodes are communities and whose self-loops hold their internal weight."""
    internal = F.sum(when(col("source") == col("target"), col("weight")).otherwise(0))
    terms = edges.groupBy("source").agg(
        (internal / total_weight - (F.sum("weight") / total_weight) ** 2).alias("term")
    )
    return terms.agg(F.sum("term")).first()[0]


def _is_star_forest(oriented_edges: DataFrame) -> bool:
    """Check that every node with an edge to a smaller node appears in no other edge."""
    endpoints = oriented_edges.select(
        posexplode(array("source", "target")).alias("end", "node")
    )
    node_flags = endpoints.groupBy("node").agg(
        ((F.min("end") == 0) & (count("*") > 1)).alias("is_tangled")
    )
    return node_flags.filter("is_tangled").isEmpty()
