"""Deterministic hash-based sampling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, conv, lit, md5, pmod, substring

DEFAULT_SEED = 42


def hash_user_item(seed: int, salt: str | None = None) -> Column:
    """Return a deterministic 32-bit hash of a row's ``user_id`` and ``item_id``.

    Unlike ``rand`` it does not depend on partitioning, row order or retries, and any system with
    MD5 can reproduce it. Different salts produce independent samples.
    """
    hash_input = concat_ws(":", lit(seed), lit(salt), "user_id", "item_id")
    return conv(substring(md5(hash_input), 1, 8), 16, 10).cast("bigint")


def to_percent_bucket(hash_value: Column) -> Column:
    """Map a hash value to an integer bucket from 0 to 99."""
    return pmod(hash_value, lit(100))
