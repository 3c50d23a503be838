"""Graph algorithms on the co-star network, where an edge connects actors who share a film.

The edge count is quadratic in cast size, so these algorithms pass messages over the bipartite
actor-film graph and run in time linear in the number of credits. Each takes distinct
(actor_id, movie_id) rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    lit,
    pmod,
    struct,
)

from clickreel.graph.costars import find_costar_pairs
from clickreel.operators.components import find_connected_components
from clickreel.operators.iteration import run_iterations
from clickreel.operators.joins import (
    lookup_join,
    shuffle_hash_join,
    union_all,
    with_group_size,
)
from clickreel.storage.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

_LEVELS_PER_TABLE = 10
_IDS_PER_LIST = 1_024
_HUB = ["hub_id", "private"]


def components(acts_in: DataFrame) -> DataFrame:
    """Return each actor's connected component ID (its minimum actor ID) and component size."""
    acts_in = materialize(acts_in)
    min_actors = acts_in.groupBy("movie_id").agg(F.min("actor_id").alias("lead"))
    connected = find_connected_components(
        lookup_join(acts_in, min_actors, "movie_id"), "actor_id", "lead"
    )
    actors = acts_in.select(col("actor_id").alias("vertex")).distinct()
    membership = lookup_join(actors, connected, "vertex", "left")
    membership = materialize(
        membership.withColumn("group", coalesce("group", "vertex"))
    )
    component_stats = membership.groupBy("group").agg(
        F.min("vertex").alias("component_id"), count("*").alias("component_size")
    )
    return lookup_join(membership, component_stats, "group").select(
        col("vertex").alias("actor_id"), "component_id", "component_size"
    )


def separation(acts_in: DataFrame, centre: int | None = None) -> DataFrame:
    """Compute each actor's distance in ``hops`` from ``centre`` using breadth-first search.

    ``via_id`` is the lowest co-star ID one hop closer to the centre, which defaults to the actor
    with the most films. Both columns are null for unreachable actors.
    """
    acts_in = materialize(acts_in)
    actors = acts_in.groupBy("actor_id").count()
    if centre is None:
        source = actors.orderBy(desc("count"), "actor_id").limit(1)
    else:
        source = actors.filter(col("actor_id") == centre)
    null_id = lit(None).cast("bigint")
    frontier, frontier_size = materialize_with_count(
        source.select("actor_id", null_id.alias("via_id"), lit(0).alias("hops"))
    )
    levels = [frontier]
    prev_frontier = frontier
    remaining = acts_in
    hops = 0
    while frontier_size:
        hops += 1
        films = lookup_join(remaining, frontier, "actor_id", "left_semi").groupBy(
            "movie_id"
        )
        films = films.agg(F.min("actor_id").alias("via_id"))
        # The graph is undirected, so a visited neighbour must be in the current or previous level.
        next_frontier = (
            lookup_join(remaining, films, "movie_id")
            .groupBy("actor_id")
            .agg(F.min("via_id").alias("via_id"), lit(hops).alias("hops"))
            .join(union_all(prev_frontier, frontier), "actor_id", "left_anti")
        )
        prev_frontier, (frontier, frontier_size) = frontier, materialize_with_count(
            next_frontier
        )
        levels.append(frontier)
        if frontier_size and len(levels) == _LEVELS_PER_TABLE:
            # Most actors are within a few hops; prune their credits so later levels skip them.
            levels = [materialize(union_all(*levels))]
            visited = levels[0].filter(col("hops") < hops)
            remaining = materialize(
                lookup_join(remaining, visited, "actor_id", "left_anti")
            )
    return actors.join(union_all(*levels), "actor_id", "left").select(
        "actor_id", "hops", "via_id"
    )


def influence(
    acts_in: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank weighted by shared films, redistributing isolated actors' rank uniformly.

    Each actor sends a contribution to each of their films and receives the sum over its cast. A
    private hub per actor, weighted by their negated film count, cancels their own contributions.
    """
    credits = materialize(with_group_size(materialize(acts_in), "movie_id", "cast"))
    costar_count = col("cast") - 1
    actors, (actor_count, isolated_count) = materialize_with_metrics(
        credits.groupBy("actor_id").agg(
            F.sum(costar_count).alias("weight"),
            count_if(costar_count > 0).alias("films"),
        ),
        count("*"),
        count_if(col("weight") == 0),
    )
    # Per-iteration base rank that every actor receives; isolated actors receive nothing else.
    base_ranks = [1 / max(actor_count, 1)]
    for _ in range(iterations):
        base_ranks.append(
            (1 - damping + damping * isolated_count * base_ranks[-1]) * base_ranks[0]
        )
    connected = actors.filter("weight > 0")
    hub_edges = materialize(
        _build_hub_edges(credits.filter(costar_count > 0), connected)
    )
    actor_hubs = _collect_chunked_lists(
        hub_edges, ["actor_id", "weight", "private"], "hub_id", "hubs"
    )
    hub_actors = _collect_chunked_lists(hub_edges, [*_HUB, "times"], "actor_id", "cast")
    sent_sum = F.sum(col("influence") / col("weight")).alias("shares")
    received_sum = F.sum(col("shares") * col("times"))

    def update_ranks(ranks: DataFrame, iteration: int) -> DataFrame:
        to_hubs = shuffle_hash_join(actor_hubs, ranks, "actor_id").withColumn(
            "hub_id", explode("ids")
        )
        hub_sums = to_hubs.groupBy(_HUB).agg(sent_sum)
        to_actors = shuffle_hash_join(hub_actors, hub_sums, _HUB).withColumn(
            "actor_id", explode("ids")
        )
        rank = (base_ranks[iteration + 1] + damping * received_sum).alias("influence")
        return to_actors.groupBy("actor_id").agg(rank)

    initial_ranks = connected.select("actor_id", lit(base_ranks[0]).alias("influence"))
    isolated_ranks = actors.filter("weight = 0").select(
        "actor_id", lit(base_ranks[-1]).alias("influence")
    )
    return union_all(
        run_iterations(initial_ranks, update_ranks, iterations), isolated_ranks
    )


def _build_hub_edges(credits: DataFrame, actors: DataFrame) -> DataFrame:
    """Build actor-to-hub edges, where ``times`` multiplies the hub sum returned to the actor."""
    film_edges = lookup_join(credits, actors, "actor_id").selectExpr(
        "actor_id", "weight", "movie_id", "false", "1", "films", "`cast`"
    )
    self_edges = actors.selectExpr(
        "actor_id", "weight", "actor_id", "true", "-films", "1", "1"
    )
    return film_edges.union(self_edges).toDF(
        "actor_id", "weight", *_HUB, "times", "hubs", "cast"
    )


def _collect_chunked_lists(
    edges: DataFrame, key: list[str], id_column: str, size: str
) -> DataFrame:
    """Collect each key's IDs into bounded ``ids`` arrays; ``size`` names the per-key count column."""
    chunk_id = pmod(F.hash(id_column), ceil(col(size) / _IDS_PER_LIST)).alias("piece")
    chunks = edges.groupBy(*key, chunk_id).agg(collect_list(id_column).alias("ids"))
    return materialize(chunks.drop("piece"))


def communities(
    acts_in: DataFrame, min_shared: int = 2, iterations: int = 10
) -> DataFrame:
    """Detect communities by synchronous label propagation over edges of ``min_shared``+ films.

    Each actor also votes for their own label with their maximum edge weight, which prevents two
    labels from oscillating. Ties are broken by the smallest label.
    """
    acts_in = materialize(acts_in)
    edges = materialize(
        find_costar_pairs(acts_in, min_shared).toDF("actor_id", "voter_id", "weight")
    )
    self_weights = edges.groupBy("actor_id").agg(F.max("weight").alias("weight"))
    all_edges = materialize(
        union_all(edges, self_weights.withColumn("voter_id", col("actor_id")))
    )
    top_label = F.min(struct((-col("votes")).alias("fewest"), "label"))["label"]

    def propagate_labels(labels: DataFrame, _: int) -> DataFrame:
        messages = lookup_join(all_edges, labels.toDF("voter_id", "label"), "voter_id")
        label_weights = messages.groupBy("actor_id", "label").agg(
            F.sum("weight").alias("votes")
        )
        return label_weights.groupBy("actor_id").agg(top_label.alias("label"))

    labels = run_iterations(
        self_weights.select("actor_id", col("actor_id").alias("label")),
        propagate_labels,
        iterations,
    )
    all_actors = acts_in.select("actor_id").distinct().join(labels, "actor_id", "left")
    membership = all_actors.select(
        "actor_id", coalesce("label", "actor_id").alias("community_id")
    )
    return with_group_size(materialize(membership), "community_id", "community_size")
