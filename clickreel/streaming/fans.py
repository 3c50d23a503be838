"""Detect when a user becomes a repeat fan of a director in a stream of rating edges."""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator
from dataclasses import replace

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnull, lit, pmod, when, xxhash64
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from clickreel.graph.fans import REPEAT_FAN_MIN_MOVIES
from clickreel.graph.filmographies import FAN_KEYS
from clickreel.graph.model import has_min_stars
from clickreel.storage.scratch import materialize
from clickreel.storage.store import Table
from clickreel.streaming.runner import StreamJob

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

REPEAT_FANS = Table(
    "repeat_fans", "director_id bigint, user_id bigint, edge_id bigint, movie_id bigint"
)

STATE_GROUPS = 16_384

# ``absent`` is a bitmask of null IDs; pandas casts columns with nulls to float, losing precision.
_LIKE_COLUMNS = ["absent", *FAN_KEYS, "movie_id", "is_new", "edge_id"]
_FILM, _IS_NEW, _EDGE = range(3, 6)


def report_repeat_fans(
    edges: DataFrame, movie_directors: DataFrame, state_groups: int = STATE_GROUPS
) -> StreamJob:
    """Build a job that appends to `REPEAT_FANS` when a user likes a second film by a director.

    The state holds at most two film IDs per (director, user) pair, so batches never scan history.
    Each Python call costs as much as processing a thousand likes, so users are hashed into
    ``state_groups`` groups with one call each. Aim for a few thousand fans per group.
    """
    likes = edges.where(has_min_stars()).join(materialize(movie_directors), "movie_id")
    null_bits = {name: 1 << n for n, name in enumerate(FAN_KEYS)}
    keyed_likes = likes.select(
        pmod(xxhash64("user_id"), lit(state_groups)).alias("group"),
        sum(isnull(name).cast("int") * bit for name, bit in null_bits.items()).alias(
            "absent"
        ),
        *[coalesce(name, lit(0)).alias(name) for name in FAN_KEYS],
        "movie_id",
        lit(1).alias("is_new"),
        "edge_id",
    )
    schema = ", ".join(f"{name} bigint" for name in _LIKE_COLUMNS)
    repeat_fans = keyed_likes.groupBy("group").applyInPandasWithState(
        _update_fan_state, schema, "liked binary", "append", GroupStateTimeout.NoTimeout
    )
    null_mask = col("absent")
    ids = {
        name: when(null_mask.bitwiseAND(bit) == 0, col(name))
        for name, bit in null_bits.items()
    }
    job = StreamJob.appending(repeat_fans.withColumns(ids), REPEAT_FANS)
    return replace(job, settings=state_groups)


def _update_fan_state(
    _: tuple[int], chunks: Iterable[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    stored_likes = np.frombuffer(state.get[0] if state.exists else b"", "<i8").reshape(
        -1, _IS_NEW
    )
    likes = np.zeros((len(stored_likes), len(_LIKE_COLUMNS)), np.int64)
    likes[:, :_IS_NEW] = stored_likes
    for chunk in chunks:
        # Skip the first column, which is the grouping key.
        likes, ranks = _get_earliest_likes(
            np.vstack([likes, chunk.to_numpy(np.int64)[:, 1:]])
        )
    is_new = likes[:, _IS_NEW] == 1
    if is_new.any():
        state.update((likes[:, :_IS_NEW].astype("<i8").tobytes(),))
        if len(qualifying_likes := likes[is_new & (ranks == REPEAT_FAN_MIN_MOVIES)]):
            yield pd.DataFrame(qualifying_likes, columns=_LIKE_COLUMNS)


def _get_earliest_likes(likes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each fan's first likes of distinct films, up to the threshold, with 1-based ranks."""
    fan_key = list(range(_FILM))
    likes, ranks = _number_rows_by_key(likes, [*fan_key, _FILM], [_IS_NEW, _EDGE])
    likes, ranks = _number_rows_by_key(
        likes[ranks == 1], fan_key, [_IS_NEW, _EDGE, _FILM]
    )
    return likes[ranks <= REPEAT_FAN_MIN_MOVIES], ranks[ranks <= REPEAT_FAN_MIN_MOVIES]


def _number_rows_by_key(
    rows: np.ndarray, key: list[int], order_by: list[int]
) -> tuple[np.ndarray, np.ndarray]:
    rows = rows[np.lexsort(rows[:, key + order_by].T[::-1])]
    is_group_start = np.concatenate(
        [[True], (rows[1:, key] != rows[:-1, key]).any(axis=1)]
    )
    positions = np.arange(len(rows))
    return rows, positions - np.maximum.accumulate(positions * is_group_start) + 1
