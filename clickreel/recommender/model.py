"""Matrix factorisation with Spark ML's ALS, supporting IDs of any type and size."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    raise_error,
    sequence,
    when,
    xxhash64,
)

from clickreel.functions.sampling import DEFAULT_SEED
from clickreel.functions.vectors import dot
from clickreel.operators.joins import lookup_join, union_all
from clickreel.recommender.ridge import (
    solve_implicit_least_squares,
    solve_least_squares,
)
from clickreel.session import run_in_parallel
from clickreel.storage.scratch import materialize, materialize_with_metrics
from clickreel.storage.store import Commit, Store, Table

USER_FACTORS = Table(
    "user_factors", "user_id bigint, training_rows bigint, factors array<float>"
)
ITEM_FACTORS = Table(
    "item_factors", "item_id bigint, training_rows bigint, factors array<float>"
)

# ALS assigns an ID to block ``id % blocks``, so a prime bucket count keeps the blocks balanced.
_INDEX_BUCKETS = 4093
# Below the minimum block size, scheduling overhead exceeds solve time; the maximum limits memory.
_MIN_BLOCK_RATINGS = 50_000
_MAX_BLOCK_RATINGS = 20_000_000
MAX_RATINGS_PER_INDEX = _MAX_BLOCK_RATINGS // 4


@dataclass(frozen=True)
class AlsSettings:
    """ALS hyperparameters. Regularisation is scaled by each ID's number of ratings.

    If ``confidence`` is set, ratings are treated as implicit feedback weighted by that factor.
    """

    rank: int = 10
    iterations: int = 5
    regularisation: float = 0.01
    seed: int = DEFAULT_SEED
    confidence: float | None = None


DEFAULT_SETTINGS = AlsSettings()


@dataclass(frozen=True)
class RatingModel:
    """User and item DataFrames of (id, training_rows, factors), scored by dot product."""

    users: DataFrame
    items: DataFrame
    rank: int

    def save(self, commit: Commit) -> RatingModel:
        """Overwrite both factor tables in a single commit and return the persisted model."""
        users, items = run_in_parallel(
            commit.spark,
            lambda: commit.replace(USER_FACTORS, self.users),
            lambda: commit.replace(ITEM_FACTORS, self.items),
        )
        commit.notes["model_rank"] = self.rank
        return RatingModel(users, items, self.rank)

    @classmethod
    def load(cls, store: Store) -> RatingModel:
        """Load the model from the store's current snapshot."""
        snapshot = store.snapshot()
        if "model_rank" not in snapshot.notes:
            raise FileNotFoundError(f"no model has been saved in {store.root}")
        return cls(
            snapshot.read(USER_FACTORS),
            snapshot.read(ITEM_FACTORS),
            snapshot.notes["model_rank"],
        )


@dataclass(frozen=True)
class IdIndex:
    """Maps user or item IDs to the 32-bit integer indices that ALS requires.

    ALS processes all ratings for an index in one task. To limit skew, a hot key is salted into
    ``copies`` indices that share its ratings evenly during training. Its final factors are then
    solved from the summed normal equations of all its ratings.
    """

    ids: DataFrame
    key: list[str]
    name: str
    rating_count: int
    has_copies: bool

    @classmethod
    def of(
        cls, ratings: DataFrame, key: Sequence[str], name: str, max_ratings: int
    ) -> IdIndex:
        """Index the distinct keys within each hash bucket, then interleave the buckets.

        This avoids a global sort and is deterministic regardless of input partitioning.
        """
        salt_count = col("copies")
        bucket_offset = (
            F.sum(salt_count).over(Window.partitionBy("bucket").orderBy(*key))
            - salt_count
        )
        index = (bucket_offset * _INDEX_BUCKETS + col("bucket")).try_cast("int")
        ids, (rating_count, hot_key_count) = materialize_with_metrics(
            ratings.groupBy(*key)
            .agg(count("*").alias("training_rows"))
            .withColumn("copies", ceil(col("training_rows") / max_ratings).cast("int"))
            .withColumn("bucket", pmod(xxhash64(*key), lit(_INDEX_BUCKETS)))
            .withColumn(
                name, coalesce(index, raise_error("ALS takes at most 2^31 ids"))
            )
            .drop("bucket"),
            F.sum("training_rows"),
            count_if(salt_count > 1),
        )
        return cls(ids, list(key), name, rating_count or 0, hot_key_count > 0)

    def number(self, ratings: DataFrame) -> DataFrame:
        """Add the ALS index column to ``ratings``.

        The salt depends on row position, so salted results are materialized to keep them stable.
        """
        indexed_ratings = lookup_join(
            ratings, self.ids.select(*self.key, self.name, "copies"), self.key
        )
        if not self.has_copies:
            return indexed_ratings.drop("copies")
        salt = pmod(F.hash(monotonically_increasing_id()), "copies")
        salted_index = col(self.name) + salt * _INDEX_BUCKETS
        return materialize(
            indexed_ratings.withColumn(self.name, salted_index).drop("copies")
        )

    def with_factors(self, als_factors: DataFrame, rank: int) -> DataFrame:
        """Join ALS's (id, features) output to the original IDs as ``factors``.

        For salted keys, the factors are averaged across salts as an initial estimate.
        """
        if not self.has_copies:
            return self.ids.join(als_factors.toDF(self.name, "factors"), self.name)
        last_index = col(self.name) + (col("copies") - 1) * _INDEX_BUCKETS
        salted_indices = explode(sequence(self.name, last_index, lit(_INDEX_BUCKETS)))
        mean_factors = array(
            *[avg(col("features")[i]).cast("float") for i in range(rank)]
        )
        salted_factors = self.ids.withColumn("id", salted_indices).join(
            als_factors, "id"
        )
        return salted_factors.groupBy(self.ids.columns).agg(
            mean_factors.alias("factors")
        )


@dataclass(frozen=True)
class IndexedRatings:
    """Ratings with their original keys, user_index and item_index, plus both ID mappings."""

    ratings: DataFrame
    users: IdIndex
    items: IdIndex


def index_ratings(
    train: DataFrame,
    user_key: Sequence[str] = ("user_id",),
    item_key: Sequence[str] = ("item_id",),
    max_ratings: int = MAX_RATINGS_PER_INDEX,
) -> IndexedRatings:
    """Assign collision-free indices to users and items. Reads ``train`` several times."""
    users, items = run_in_parallel(
        train.sparkSession,
        lambda: IdIndex.of(train, user_key, "user_index", max_ratings),
        lambda: IdIndex.of(train, item_key, "item_index", max_ratings),
    )
    ratings = train.select(*user_key, *item_key, "rating")
    return IndexedRatings(items.number(users.number(ratings)), users, items)


def fit(
    indexed: IndexedRatings,
    settings: AlsSettings = DEFAULT_SETTINGS,
    concurrent: int = 1,
) -> RatingModel:
    """Fit a model on already indexed ratings, which can be reused to compare hyperparameters.

    ``concurrent`` is the number of fits that share the cluster.
    """
    users = indexed.users
    items = indexed.items
    rank = settings.rank
    if users.rating_count == 0:
        null_factors = lit(None).cast("array<float>").alias("factors")
        return RatingModel(
            users.ids.select("*", null_factors),
            items.ids.select("*", null_factors),
            rank,
        )
    als_model = _fit_als(indexed, settings, concurrent)
    user_factors = users.with_factors(als_model.userFactors, rank)
    item_factors = items.with_factors(als_model.itemFactors, rank)
    solve_salted = partial(_solve_salted_factors, indexed.ratings, settings=settings)
    item_factors = solve_salted(items, item_factors, users, user_factors)
    user_factors = solve_salted(users, user_factors, items, item_factors)
    return RatingModel(user_factors, item_factors, rank)


def _fit_als(
    indexed: IndexedRatings, settings: AlsSettings, concurrent: int
) -> ALSModel:
    rating_count = indexed.users.rating_count
    cores = indexed.ratings.sparkSession.sparkContext.defaultParallelism
    # Each iteration shuffles an ID's factors to every block that needs them, so limit the block
    # count to about two tasks per core across all concurrent fits.
    tasks_per_fit = min(cores, math.ceil(2 * cores / concurrent))
    num_blocks = max(
        min(tasks_per_fit, math.ceil(rating_count / _MIN_BLOCK_RATINGS)),
        math.ceil(rating_count / _MAX_BLOCK_RATINGS),
    )
    als = ALS(
        userCol=indexed.users.name,
        itemCol=indexed.items.name,
        rank=settings.rank,
        maxIter=settings.iterations,
        regParam=settings.regularisation,
        seed=settings.seed,
        implicitPrefs=settings.confidence is not None,
        alpha=settings.confidence or 0.0,
        numUserBlocks=num_blocks,
        numItemBlocks=num_blocks,
    )
    try:
        return als.fit(indexed.ratings)
    except Py4JJavaError as error:
        if "SingularMatrixException" not in str(error):
            raise
        keyed_ratings = indexed.ratings.select(
            *indexed.users.key, *indexed.items.key, "rating"
        )
        extremes = [
            row.asDict()
            for row in keyed_ratings.orderBy(F.abs("rating").desc()).take(5)
        ]
        raise ValueError(
            "the ratings differ too much in size to be solved with this regularisation; "
            f"the most extreme are {extremes}"
        ) from error


def _solve_salted_factors(
    ratings: DataFrame,
    side: IdIndex,
    factors: DataFrame,
    other_side: IdIndex,
    other_factors: DataFrame,
    settings: AlsSettings,
) -> DataFrame:
    """Replace each salted key's factors with the exact solution over all its ratings."""
    if not side.has_copies:
        return factors
    hot_keys = side.ids.filter("copies > 1")
    fixed_factors = other_factors.select(*other_side.key, "factors")
    hot_key_ratings = lookup_join(
        lookup_join(ratings, hot_keys, side.key, "left_semi"),
        fixed_factors,
        other_side.key,
    )
    solver_args = (settings.rank, settings.regularisation)
    if settings.confidence is None:
        solved_factors = solve_least_squares(hot_key_ratings, side.key, *solver_args)
    else:
        solved_factors = solve_implicit_least_squares(
            hot_key_ratings, side.key, fixed_factors, *solver_args, settings.confidence
        )
    solved_factors = materialize(
        hot_keys.join(solved_factors.select(*side.key, "factors"), side.key)
    )
    return factors.filter("copies = 1").unionByName(solved_factors)


def train_als(
    train: DataFrame, settings: AlsSettings = DEFAULT_SETTINGS
) -> RatingModel:
    """Fit a model on stored or materialized (user_id, item_id, rating) rows."""
    return fit(index_ratings(train), settings)


def predict_ratings(
    model: RatingModel, pairs: DataFrame, keep_unscored: bool = False
) -> DataFrame:
    """Add an unclipped ``prediction`` for each user-item pair.

    Rows with an unknown ID are dropped, or get a null prediction if ``keep_unscored`` is set.
    """
    join_type = "left" if keep_unscored else "inner"
    users = model.users.select("user_id", col("factors").alias("user_factors"))
    items = model.items.select("item_id", col("factors").alias("item_factors"))
    # Join items first: factors from the first join are shuffled with the pairs, and the repeated
    # factors of popular items compress best.
    pairs_with_factors = lookup_join(
        lookup_join(pairs, items, "item_id", join_type), users, "user_id", join_type
    )
    prediction = dot("user_factors", "item_factors", model.rank)
    return pairs_with_factors.select(*pairs.columns, prediction.alias("prediction"))


def predict_with_fallback(
    model: RatingModel,
    pairs: DataFrame,
    item_means: DataFrame,
    overall_mean: float | None,
) -> DataFrame:
    """Score every pair with the model, falling back to the item mean and then the overall mean.

    The ``basis`` column records which predictor was used. ``item_means`` has columns
    (item_id, item_mean).
    """
    scored_pairs = predict_ratings(model, pairs, keep_unscored=True)
    prediction_source = (
        when(col("prediction").isNotNull(), "model")
        .when(col("item_mean").isNotNull(), "item_mean")
        .otherwise("overall_mean")
    )
    prediction = coalesce("prediction", "item_mean", lit(overall_mean))
    return lookup_join(scored_pairs, item_means, "item_id", "left").select(
        *pairs.columns, prediction_source.alias("basis"), prediction.alias("prediction")
    )


def load_factors(store: Store) -> DataFrame:
    """Load the saved user and item factors, if any, as (side, entity_id, training_rows, factors)."""
    snapshot = store.snapshot()
    return union_users_and_items(
        snapshot.read(USER_FACTORS),
        snapshot.read(ITEM_FACTORS),
        "training_rows",
        "factors",
    )


def union_users_and_items(
    users: DataFrame, items: DataFrame, *columns: str
) -> DataFrame:
    """Union user and item rows into one DataFrame of (side, entity_id, columns)."""
    return union_all(
        users.select(
            lit("user").alias("side"), col("user_id").alias("entity_id"), *columns
        ),
        items.select(
            lit("item").alias("side"), col("item_id").alias("entity_id"), *columns
        ),
    )
