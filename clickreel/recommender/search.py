"""Top-k maximum inner product search that avoids scoring every query-target pair.

Targets are sharded by direction and norm. Each query probes its most promising shard first, then
only the shards whose bounding cone could still contain a better match. Exact search, whose result
does not depend on the sharding, broadcasts the targets instead if there are few enough.

Each task searches a bundle of shards, so a query is shuffled once per bundle, not once per shard.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    when,
    xxhash64,
)

from clickreel.operators.joins import lookup_join, union_all
from clickreel.operators.ranking import number_rows, top_k
from clickreel.recommender import cones
from clickreel.recommender.cones import BoundingCones, Shard, nearest_pivot
from clickreel.session import parallelism
from clickreel.storage.scratch import materialize, materialize_with_metrics

# Pickle these modules by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(cones)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

EXACT = 1.0
NEARLY_EXACT = 0.6

MAX_SHARD_TARGETS = 200_000
_SHARDS_PER_TASK = 24
_QUERIES_PER_TASK = 500_000
_BANS_PER_TASK = 2_000_000
_QUERIES_PER_BATCH = 10_000

_MATCHES = "query_id bigint, place int, target_id bigint, score double"
_MATCHES_ARROW = pa.schema(
    {
        "query_id": pa.int64(),
        "place": pa.int32(),
        "target_id": pa.int64(),
        "score": pa.float64(),
    }
)


def find_top_k_matches(
    queries: DataFrame,
    targets: DataFrame,
    k: int,
    excluded: DataFrame | None = None,
    reach: float = EXACT,
    max_shard_targets: int = MAX_SHARD_TARGETS,
) -> DataFrame:
    """Return each query's top ``k`` targets by dot product, as (query_id, place, target_id, score).

    ``queries`` and ``targets`` each have two columns, an id and a vector. ``excluded`` holds the
    (query id, target id) pairs to omit from the result. A ``reach`` below `EXACT` prunes more
    targets at the cost of slightly lower recall; the returned scores are always exact.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries = queries.toDF("query_id", "vector").withColumn("floor", lit(-math.inf))
    targets = targets.toDF("target_id", "vector")
    excluded = None if excluded is None else excluded.toDF("query_id", "target_id")
    target_count = targets.count()
    if target_count == 0:
        return queries.sparkSession.createDataFrame([], _MATCHES)
    if reach == EXACT and target_count <= max_shard_targets:
        return _search_broadcast(queries, targets, excluded, k, reach)
    shard_size = math.ceil(max_shard_targets / 4)
    sharded = _assign_shards(
        targets, shard_size, pivot_count=math.ceil(target_count / shard_size / 2)
    )
    return _search_shards(queries, sharded, excluded, k, reach)


def _search_broadcast(
    queries: DataFrame,
    targets: DataFrame,
    excluded: DataFrame | None,
    k: int,
    reach: float,
) -> DataFrame:
    spark = queries.sparkSession
    shard = spark.sparkContext.broadcast(targets.toArrow())
    probes = _with_exclusions(queries, targets.select("target_id"), excluded)
    return probes.repartition(parallelism(spark), xxhash64("query_id")).mapInArrow(
        lambda batches: _search_batches(_to_shard(shard.value), batches, k, reach),
        _MATCHES,
    )


def _search_shards(
    queries: DataFrame,
    targets: DataFrame,
    excluded: DataFrame | None,
    k: int,
    reach: float,
) -> DataFrame:
    shard_ids, shard_cones = _compute_shard_cones(targets)

    @arrow_udf("bigint")
    def to_shard_index(shards: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(shard_ids, shards.to_numpy()))

    @arrow_udf("bigint")
    def select_initial_shard(vectors: pa.Array) -> pa.Array:
        return pa.array(shard_cones.likeliest(_to_matrix(vectors)))

    @arrow_udf("array<bigint>")
    def build_candidate_masks(
        vectors: pa.Array, thresholds: pa.Array, visited: pa.Array
    ) -> pa.Array:
        is_candidate = shard_cones.worth_visiting(
            _to_matrix(vectors), thresholds.to_numpy(), reach
        )
        is_candidate[np.arange(len(is_candidate)), visited.to_numpy()] = False
        bundles = np.split(
            is_candidate,
            range(_SHARDS_PER_TASK, len(shard_ids), _SHARDS_PER_TASK),
            axis=1,
        )
        masks = np.stack(
            [bundle @ (1 << np.arange(bundle.shape[1])) for bundle in bundles], axis=1
        )
        offsets = np.arange(0, masks.size + 1, len(bundles), dtype=np.int32)
        return pa.ListArray.from_arrays(offsets, masks.ravel())

    targets = targets.withColumn("shard", to_shard_index("shard"))
    if excluded is None:
        bans = targets.select(lit(0).alias("query_id"), "target_id", "shard").limit(0)
    else:
        bans = materialize(
            lookup_join(excluded, targets.select("target_id", "shard"), "target_id")
        )
    initial_probes = materialize(
        queries.withColumns(
            {"bundle": select_initial_shard("vector"), "wanted": lit(1)}
        )
    )
    initial_matches = materialize(
        _visit_shards(initial_probes, targets, bans, k, reach, len(shard_ids), 1)
    )
    thresholds = initial_matches.filter(col("place") == k).select("query_id", "score")
    routes = materialize(
        initial_probes.join(thresholds, "query_id", "left")
        .withColumn("floor", coalesce("score", "floor"))
        .select(
            "query_id",
            "vector",
            "floor",
            build_candidate_masks("vector", "floor", "bundle").alias("all"),
        )
    )
    remaining_probes = routes.select(
        "query_id", "vector", "floor", posexplode("all").alias("bundle", "wanted")
    ).filter(col("wanted") != 0)
    remaining_matches = _visit_shards(
        remaining_probes, targets, bans, k, reach, len(shard_ids), _SHARDS_PER_TASK
    )
    matches = union_all(initial_matches, remaining_matches)
    return top_k(matches, ["query_id"], [desc("score"), "target_id"], k)


def _assign_shards(targets: DataFrame, shard_size: int, pivot_count: int) -> DataFrame:
    """Assign each target a ``shard``: group by nearest sampled pivot, then split groups by norm."""
    sampled = targets.orderBy(xxhash64("target_id")).limit(pivot_count)
    pivots = _to_matrix(sampled.toArrow()["vector"])

    @arrow_udf("bigint")
    def assign_pivot(vectors: pa.Array) -> pa.Array:
        return pa.array(nearest_pivot(_to_matrix(vectors), pivots))

    clustered = targets.withColumns(
        {"pivot": assign_pivot("vector"), "size": _squared_norm()}
    )
    numbered = number_rows(
        materialize(clustered), ["pivot"], [desc("size"), "target_id"], "n"
    )
    shard = expr(f"(n - 1) DIV {shard_size}") * pivot_count + col("pivot")
    return materialize(numbered.select("target_id", "vector", shard.alias("shard")))


def _squared_norm() -> Column:
    return aggregate("vector", lit(0.0), lambda acc, x: acc + x * x)


def _compute_shard_cones(targets: DataFrame) -> tuple[np.ndarray, BoundingCones]:
    """Collect the shard ids and their bounding cones to the driver.

    A model has at most 2^31 ids, which yields only tens of thousands of shards.
    """

    def compute_cone(shard_targets: pa.Table) -> pa.Table:
        cone = BoundingCones.around([_to_matrix(shard_targets["vector"])])
        fields = {name: values.tolist() for name, values in cone._asdict().items()}
        return pa.table({"shard": shard_targets["shard"][:1], **fields})

    schema = "shard bigint, axes array<double>, angles double, lengths double"
    table = (
        targets.groupBy("shard")
        .applyInArrow(compute_cone, schema)
        .toArrow()
        .sort_by("shard")
    )
    angles = table["angles"].to_numpy()
    lengths = table["lengths"].to_numpy()
    return table["shard"].to_numpy(), BoundingCones(
        _to_matrix(table["axes"]), angles, lengths
    )


def _visit_shards(
    probes: DataFrame,
    targets: DataFrame,
    bans: DataFrame,
    k: int,
    reach: float,
    shard_count: int,
    width: int,
) -> DataFrame:
    """Search the shards selected by each probe's ``wanted`` bitmask within its bundle.

    A bundle holds up to ``width`` shards. To mitigate skew, queries are salted by ``lane`` and a
    heavily queried bundle is replicated across several lanes.
    """
    bundle = expr(f"shard DIV {width}")
    probes = probes.withColumn("bundle", col("bundle").cast("bigint"))
    targets, bans = targets.withColumn("bundle", bundle), bans.withColumn(
        "bundle", bundle
    )
    salt_counts, num_partitions = _compute_bundle_parallelism(
        probes, bans, math.ceil(shard_count / width)
    )
    query_salt = pmod(xxhash64(col("query_id").cast("bigint")), "lanes")

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            df.join(broadcast(salt_counts), "bundle")
            .withColumn("lane", salt)
            .drop("lanes")
        )

    def search_bundle(bundle_probes: pa.Table, bundle_rows: pa.Table) -> pa.Table:
        matches = []
        for shard in pc.unique(bundle_rows["shard"]).to_pylist():
            shard_probes = bundle_probes.filter(
                (bundle_probes["wanted"].to_numpy() >> shard % width) & 1 == 1
            )
            if len(shard_probes):
                shard_rows = bundle_rows.filter(pc.equal(bundle_rows["shard"], shard))
                shard_targets = _to_shard(
                    shard_rows.filter(pc.is_null(shard_rows["query_id"]))
                )
                shard_probes = _append_exclusion_lists(
                    shard_probes, shard_rows.filter(pc.is_valid(shard_rows["query_id"]))
                )
                matches += _search_batches(
                    shard_targets, shard_probes.to_batches(_QUERIES_PER_BATCH), k, reach
                )
        return pa.Table.from_batches(matches, _MATCHES_ARROW)

    replicated_targets = with_salt(targets, explode(sequence(lit(0), col("lanes") - 1)))
    grouped_probes, grouped_bundles = (
        df.repartition(num_partitions, "bundle", "lane").groupBy("bundle", "lane")
        for df in (
            with_salt(probes, query_salt),
            union_all(replicated_targets, with_salt(bans, query_salt)),
        )
    )
    return grouped_probes.cogroup(grouped_bundles).applyInArrow(search_bundle, _MATCHES)


def _compute_bundle_parallelism(
    probes: DataFrame, bans: DataFrame, bundle_count: int
) -> tuple[DataFrame, int]:
    """Return the number of salt buckets (``lanes``) for each probed bundle, and their total.

    The counts are chosen to limit the load per task while using all available cores.
    """
    cores = probes.sparkSession.sparkContext.defaultParallelism
    workload = union_all(
        probes.select("bundle", "wanted"), bans.select("bundle", "shard")
    )
    probe_count = count("wanted")
    salt_buckets = greatest(
        ceil(probe_count / _QUERIES_PER_TASK),
        ceil(count("shard") / _BANS_PER_TASK),
        least(
            ceil(probe_count / _QUERIES_PER_BATCH),
            lit(math.ceil(2 * cores / bundle_count)),
        ),
    )
    salt_counts = (
        workload.groupBy("bundle")
        .agg(when(probe_count > 0, salt_buckets).alias("lanes"))
        .dropna()
    )
    materialized, (total,) = materialize_with_metrics(salt_counts, F.sum("lanes"))
    return materialized, total or 1


def _append_exclusion_lists(probes: pa.Table, bans: pa.Table) -> pa.Table:
    exclusions = bans.group_by("query_id", use_threads=False).aggregate(
        [("target_id", "list")]
    )
    indices = pc.index_in(probes["query_id"], exclusions["query_id"])
    return probes.append_column("banned", exclusions["target_id_list"].take(indices))


def _with_exclusions(
    probes: DataFrame, targets: DataFrame, excluded: DataFrame | None
) -> DataFrame:
    """Add each probe's excluded target ids as an array, bounded by the size of one shard."""
    if excluded is None:
        return probes.withColumn("banned", lit(None).cast("array<bigint>"))
    matched = lookup_join(excluded, targets, "target_id")
    exclusions = matched.groupBy("query_id").agg(
        collect_set("target_id").alias("banned")
    )
    return probes.join(exclusions, "query_id", "left")


def _search_batches(
    shard: Shard, batches: Iterable[pa.RecordBatch], k: int, reach: float
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        thresholds = batch["floor"].to_numpy()
        target_ids, scores = shard.search(
            _to_matrix(batch["vector"]),
            thresholds,
            pc.list_parent_indices(batch["banned"]).to_numpy(),
            pc.list_flatten(batch["banned"]).to_numpy(),
            k,
            reach,
        )
        rows, ranks = np.nonzero((scores > -np.inf) & (scores >= thresholds[:, None]))
        query_ids = batch["query_id"].to_numpy()[rows]
        columns = [query_ids, ranks + 1, target_ids[rows, ranks], scores[rows, ranks]]
        yield pa.record_batch(columns, schema=_MATCHES_ARROW)


def _to_shard(targets: pa.Table) -> Shard:
    return Shard(targets["target_id"].to_numpy(), _to_matrix(targets["vector"]))


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return (
        pc.list_flatten(vectors).to_numpy().astype(np.float64).reshape(len(vectors), -1)
    )
