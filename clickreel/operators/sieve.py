"""Exact semi- and anti-joins that use a Bloom filter to shuffle only likely matches."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    pmod,
    xxhash64,
)

from clickreel.operators.joins import lookup_join
from clickreel.storage.scratch import materialize

_WORDS = 1 << 19
_BITS_PER_KEY = 3


class BloomKeyFilter:
    """A table of join keys with a bounded-size Bloom filter.

    The filter is broadcast and rules out most rows on the map side. Remaining candidates are joined
    to the actual keys, so a very large key set increases shuffling but never affects correctness.
    """

    def __init__(self, keys: DataFrame) -> None:
        self._keys = materialize(keys.distinct())
        self._on = keys.columns
        key_cols = [col(field.name).cast(field.dataType) for field in keys.schema]
        positions = [F.hash(lit(seed), *key_cols) for seed in range(_BITS_PER_KEY)]
        bits = [
            call_function("shiftleft", lit(1).cast("bigint"), pos) for pos in positions
        ]
        self._word = pmod(xxhash64(*key_cols), lit(_WORDS))
        self._mask = reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)
        keys_by_word = self._keys.groupBy(self._word.alias("_word"))
        self._filter = materialize(keys_by_word.agg(bit_or(self._mask).alias("_bits")))

    def matching(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is in the key set (semi-join)."""
        return lookup_join(self._sift(df, True), self._keys, self._on, "semi").select(
            df.columns
        )

    def others(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return unmatched rows as (unshuffled Bloom filter negatives, false positives)."""
        false_positives = lookup_join(
            self._sift(df, True), self._keys, self._on, "anti"
        )
        return self._sift(df, False), false_positives.select(df.columns)

    def _sift(self, df: DataFrame, keep_candidates: bool) -> DataFrame:
        joined = df.withColumn("_word", self._word).join(
            broadcast(self._filter), "_word", "left"
        )
        might_contain = coalesce("_bits", lit(0)).bitwiseAND(self._mask) == self._mask
        return joined.filter(
            might_contain if keep_candidates else ~might_contain
        ).select(df.columns)
