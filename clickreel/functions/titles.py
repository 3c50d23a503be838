"""Normalised join key for matching spelling variants of film titles."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit


def title_key(title: Column | str) -> Column:
    """Normalise a title to NFKD, keep only letters and numbers, and lowercase each character.

    Spark has no Unicode normalisation and its ``lower`` special-cases word-final sigma, so this
    uses Arrow's vectorised string kernels. A null title maps to an empty string.
    """

    @arrow_udf("string")
    def match_key(titles: pa.Array) -> pa.Array:
        decomposed = pc.utf8_normalize(titles, "NFKD")
        return pc.utf8_lower(
            pc.replace_substring_regex(decomposed, r"[^\p{L}\p{N}]+", "")
        )

    # With a nullable join key, Catalyst would infer a not-null filter and evaluate the UDF twice.
    return coalesce(match_key(title), lit(""))
