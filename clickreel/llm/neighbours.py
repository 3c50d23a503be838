"""Approximate nearest neighbour search by cosine, using learned partitions (Dong et al., 2020).

The k-NN graph of a sample is split into balanced partitions, and a softmax classifier is trained to
predict them. It assigns each vector to its most likely partition and routes each query to several
likely partitions, where candidates are ranked by exact cosine similarity.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    dense_rank,
    desc,
    explode,
    lit,
    log,
    pmod,
    sequence,
    size,
)

from clickreel.llm.frames import uniform
from clickreel.llm.graph_partition import partition_graph, find_nearest_rows
from clickreel.llm.training import adam, softmax
from clickreel.session import parallelism
from clickreel.storage.scratch import materialize

_GRAPH_DEGREE = 10
_ROWS_PER_PART = 64
_STEPS, _RATE = 60, 0.05
_HOLDOUT_DIVISOR = 8
_ROUTING_BATCH_SIZE = 4096
_ROUNDING_TOLERANCE = 1e-9
_RESULT_COLUMNS = ["query_id", "rank", "vec_id", "score"]
_CANDIDATE_SCHEMA = "query_id long, vec_id long, score double"


@dataclass(frozen=True)
class IndexOptions:
    """Options for building and searching a vector index.

    The router is trained on at most ``sample_rows`` vectors. ``partitions`` defaults to the square
    root of the row count, capped at ``sample_rows // 64``. The number of partitions probed per
    query is tuned to reach ``target_recall`` on held-out vectors: few for clustered data, most for
    unclustered data. A task compares about ``tile_rows`` vectors with a quarter as many queries at
    a time, regardless of partition size or the number of identical vectors.
    """

    sample_rows: int = 8192
    partitions: int | None = None
    target_recall: float = 0.96
    tile_rows: int = 4096
    seed: int = 42


@dataclass(frozen=True)
class Router:
    """A softmax classifier that maps unit vectors to partitions, with the probe count per query."""

    weights: np.ndarray
    bias: np.ndarray
    probes: int

    def ranking(self, vectors: np.ndarray) -> np.ndarray:
        """Rank all partitions for each vector, from most to least likely."""
        return np.argsort(
            -(_l2_normalize(vectors) @ self.weights + self.bias), axis=1, kind="stable"
        )


@dataclass(frozen=True)
class VectorIndex:
    """Materialized (id, vector, partition) rows, with their router and partition sizes."""

    rows: DataFrame
    router: Router
    sizes: np.ndarray
    options: IndexOptions

    def search(
        self,
        queries: DataFrame,
        k: int,
        id_col: str = "vec_id",
        vector_col: str = "embedding",
    ) -> DataFrame:
        """Return (query_id, rank, vec_id, score) for each query's approximate top ``k`` neighbours.

        The score is the double-precision cosine similarity of the original vectors. Ranks start at
        1, and ties go to the smaller id. Rows with the query's own id are excluded. Extra
        partitions are probed if the default ones hold too few rows. Queries are validated like the
        indexed vectors, and queries with the same id share one result list.
        """
        if k < 1:
            raise ValueError("k must be at least 1")
        queries = _filter_valid_vectors(queries, id_col, vector_col)
        queries = queries.filter(size("vector") == len(self.router.weights)).distinct()
        routed = materialize(
            _route_to_partitions(queries, self.router, self.sizes, least_rows=k + 1)
        )
        probes = routed.select("id", "vector", explode("partitions").alias("partition"))
        rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        rank = dense_rank().over(rank_window)
        ranked = self._compare_in_tiles(probes, k).withColumn("rank", rank)
        return ranked.filter(col("rank") <= k).select(_RESULT_COLUMNS).distinct()

    def _compare_in_tiles(self, probes: DataFrame, k: int) -> DataFrame:
        """Split each partition's rows and queries into blocks, and compare every pair of blocks."""
        tile_rows = self.options.tile_rows
        row_blocks = _block_count(self.sizes, tile_rows)
        probe_blocks = _block_count(
            _count_partition_rows(probes, len(self.sizes)), max(1, tile_rows // 4)
        )
        rows = _group_by_tile(
            self.rows, ("row_block", row_blocks), ("visit_block", probe_blocks)
        )
        probes = _group_by_tile(
            probes, ("visit_block", probe_blocks), ("row_block", row_blocks)
        )
        return probes.cogroup(rows).applyInArrow(
            lambda a, b: _find_top_k_in_tile(a, b, k), _CANDIDATE_SCHEMA
        )


def build_index(
    vectors: DataFrame,
    options: IndexOptions = IndexOptions(),
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> VectorIndex:
    """Fit a router on a bounded sample and assign every valid vector to a partition.

    A row is skipped if its id or vector is null, if the vector is zero or has a null or non-finite
    component, or if its dimension is not the most common one. Duplicate rows are indexed once, and
    searching an empty index returns no results.
    """
    valid_df = _filter_valid_vectors(vectors, id_col, vector_col)
    dim_counts = valid_df.groupBy(size("vector").alias("length")).count()
    dim, num_vectors = dim_counts.orderBy(desc("count"), "length").first() or (1, 0)
    valid_df = valid_df.filter(size("vector") == dim)
    random_value = uniform(lit(options.seed), "id", "vector")
    sample = valid_df.filter(
        random_value * num_vectors < options.sample_rows
    ).distinct()
    sample = sample.orderBy(random_value).limit(options.sample_rows)
    router = _fit_router(
        _to_matrix(sample.toArrow()["vector"], dim), num_vectors, options
    )
    num_partitions = len(router.bias)
    routed = _route_to_partitions(
        valid_df.distinct(), replace(router, probes=1), np.zeros(num_partitions), 0
    )
    rows = materialize(
        routed.select("id", "vector", col("partitions")[0].alias("partition"))
    )
    return VectorIndex(
        rows, router, _count_partition_rows(rows, num_partitions), options
    )


def _filter_valid_vectors(
    vectors: DataFrame, id_col: str, vector_col: str
) -> DataFrame:
    df = vectors.select(
        col(id_col).cast("long").alias("id"), col(vector_col).alias("vector")
    )
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    return df.filter(col("id").isNotNull() & (F.abs(log(squared_norm)) < math.inf))


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    return np.asarray(pc.list_flatten(vectors), np.float64).reshape(-1, dim)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _fit_router(sample: np.ndarray, num_vectors: int, options: IndexOptions) -> Router:
    """Train the router on distinct unit vectors and tune its probe count on a holdout set."""
    rng = np.random.default_rng(options.seed)
    unit_vectors = rng.permutation(
        np.unique(_l2_normalize(sample).astype(np.float32), axis=0)
    )
    num_partitions = options.partitions or min(
        math.isqrt(num_vectors), options.sample_rows // _ROWS_PER_PART
    )
    num_partitions = min(num_partitions, len(unit_vectors) // _GRAPH_DEGREE)
    if num_partitions < 2:
        return Router(np.zeros((sample.shape[1], 1)), np.zeros(1), probes=1)

    holdout_idx = np.arange(len(unit_vectors) // _HOLDOUT_DIVISOR)
    train_vectors = unit_vectors[len(holdout_idx) :]
    neighbours = find_nearest_rows(
        train_vectors, np.arange(len(train_vectors)), _GRAPH_DEGREE
    )
    one_hot = np.eye(num_partitions, dtype=np.float32)[
        partition_graph(neighbours, num_partitions, rng)
    ]
    soft_labels = sum((one_hot[column] for column in neighbours.T), one_hot) / (
        _GRAPH_DEGREE + 1
    )
    router = _fit_softmax(train_vectors, soft_labels)

    ranking = router.ranking(unit_vectors)
    neighbour_partitions = ranking[:, 0][
        find_nearest_rows(unit_vectors, holdout_idx, _GRAPH_DEGREE)
    ]
    min_probes = (
        np.take_along_axis(
            np.argsort(ranking[holdout_idx], axis=1), neighbour_partitions, axis=1
        )
        + 1
    )
    return replace(
        router,
        probes=int(np.quantile(min_probes, options.target_recall, method="higher")),
    )


def _fit_softmax(vectors: np.ndarray, soft_labels: np.ndarray) -> Router:
    """Fit a classifier to the partition distribution of each unit vector and its neighbours."""
    mean = vectors.mean(axis=0)
    std = (vectors - mean).std()
    inputs = np.column_stack(
        [(vectors - mean) / std, np.ones(len(vectors), np.float32)]
    )
    weights = np.zeros((inputs.shape[1], soft_labels.shape[1]), np.float32)
    adam(
        [weights],
        lambda: [inputs.T @ (softmax(inputs @ weights) - soft_labels)],
        _STEPS,
        _RATE,
    )
    return Router(weights[:-1] / std, weights[-1] - mean @ weights[:-1] / std, probes=1)


def _route_to_partitions(
    df: DataFrame, router: Router, sizes: np.ndarray, least_rows: int
) -> DataFrame:
    """Add the top-ranked ``partitions``, extended until they cover at least ``least_rows`` rows."""

    def route_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _ROUTING_BATCH_SIZE):
                chunk = batch.slice(start, _ROUTING_BATCH_SIZE)
                ranking = router.ranking(
                    _to_matrix(chunk["vector"], len(router.weights))
                )
                probe_mask = (
                    np.cumsum(sizes[ranking], axis=1) - sizes[ranking] < least_rows
                )
                probe_mask[:, : router.probes] = True
                offsets = np.append(0, np.cumsum(probe_mask.sum(axis=1)))
                partitions = pa.ListArray.from_arrays(
                    offsets, ranking[probe_mask].astype(np.int32)
                )
                yield chunk.append_column("partitions", partitions)

    return df.mapInArrow(route_batches, f"{df.schema.toDDL()}, partitions array<int>")


def _count_partition_rows(df: DataFrame, num_partitions: int) -> np.ndarray:
    counts = dict(df.groupBy("partition").count().collect())
    return np.array([counts.get(partition, 0) for partition in range(num_partitions)])


def _block_count(sizes: np.ndarray, block_rows: int) -> Column:
    """Return the number of blocks in each row's partition."""
    return lit((-(-sizes // block_rows)).astype(np.int32))[col("partition")]


def _group_by_tile(
    df: DataFrame, this_side: tuple[str, Column], other_side: tuple[str, Column]
) -> GroupedData:
    """Hash each row to one block on this side and replicate it for each block on the other side."""
    (block_col, num_blocks), (other_block_col, num_other_blocks) = this_side, other_side
    replicated = df.filter(num_other_blocks > 0).select(
        *[col(name).alias(name) for name in ("id", "vector", "partition")],
        pmod(F.hash("id", "vector"), num_blocks).cast("int").alias(block_col),
        explode(sequence(lit(0), num_other_blocks - 1)).alias(other_block_col),
    )
    tile_cols = ["partition", *sorted([block_col, other_block_col])]
    return replicated.repartition(parallelism(df.sparkSession), *tile_cols).groupBy(
        *tile_cols
    )


def _find_top_k_in_tile(queries: pa.Table, rows: pa.Table, k: int) -> pa.Table:
    """Return the top ``k`` rows for each query by cosine similarity.

    A matrix product selects the candidates. Its rounding depends on a row's position in the tile,
    so candidates are rescored row by row to give identical vectors exactly equal scores.
    """
    results = {"query_id": [], "vec_id": [], "score": []}
    if len(queries) and len(rows):
        ids = rows["id"].to_numpy()
        dim = len(rows["vector"][0])
        vectors = _to_matrix(rows["vector"], dim)
        query_vectors = _to_matrix(queries["vector"], dim)
        norms = np.sqrt((vectors * vectors).sum(axis=1))
        approx_scores = _l2_normalize(query_vectors) @ (vectors / norms[:, None]).T
        approx_scores[queries["id"].to_numpy()[:, None] == ids] = -np.inf
        cutoffs = (
            np.partition(approx_scores, -min(k, len(ids)))[:, -min(k, len(ids))]
            - _ROUNDING_TOLERANCE
        )
        for query_id, query, query_scores, cutoff in zip(
            queries["id"].to_pylist(), query_vectors, approx_scores, cutoffs
        ):
            candidates = np.flatnonzero(query_scores > cutoff)
            scores = (vectors[candidates] * query).sum(axis=1) / (
                norms[candidates] * np.sqrt((query**2).sum())
            )
            top_k = np.lexsort((ids[candidates], -scores))[:k]
            results["query_id"] += [query_id] * len(top_k)
            results["vec_id"] += ids[candidates][top_k].tolist()
            results["score"] += scores[top_k].tolist()
    return pa.table(
        results, pa.schema(zip(results, (pa.int64(), pa.int64(), pa.float64())))
    )
