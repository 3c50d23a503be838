"""Reconcile the film catalog with an external list of canonical titles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    max_by,
    sequence,
    struct,
    try_add,
    when,
)

from clickreel.functions.titles import title_key
from clickreel.operators.fuzzy_join import fuzzy_join_texts
from clickreel.operators.joins import lookup_join
from clickreel.storage.scratch import materialize

MATCH_KEY = ["release_year", "title_key"]


def add_title_keys(
    df: DataFrame, column: str = "title", key_col: str = "title_key"
) -> DataFrame:
    """Add a normalized match key derived from a title column."""
    return df.withColumn(key_col, title_key(column))


def latest_catalog(parsed_lines: DataFrame) -> DataFrame:
    """Deduplicate parsed catalog lines, keeping the last line for each item."""
    latest = max_by(struct("release_year", "title", "full_title"), "line_no").alias(
        "film"
    )
    return parsed_lines.groupBy("item_id").agg(latest).select("item_id", "film.*")


def index_canonical_titles(canonical: DataFrame) -> DataFrame:
    """Return the candidate count and minimum canonical title per release year and title key."""
    return (
        add_title_keys(canonical)
        .groupBy(MATCH_KEY)
        .agg(count("*").alias("candidates"), F.min("title").alias("title"))
    )


def resolve_titles(
    catalog: DataFrame, index: DataFrame, keep_commas: bool = False
) -> DataFrame:
    """Use the canonical title if exactly one matches on year and key, otherwise the catalog title.

    Catalog titles are truncated at the first comma unless ``keep_commas`` is set.
    """
    source_title = col("full_title" if keep_commas else "title").alias("own_title")
    items = add_title_keys(
        catalog.select("item_id", "release_year", source_title), "own_title"
    )
    num_candidates = coalesce("candidates", lit(0))
    return lookup_join(items, index, MATCH_KEY, "left").select(
        "item_id",
        "release_year",
        when(num_candidates == 1, col("title"))
        .otherwise(col("own_title"))
        .alias("title"),
        num_candidates.alias("candidates"),
        (num_candidates == 1).alias("matched"),
    )


def attach_titles(df: DataFrame, titles: DataFrame) -> DataFrame:
    """Left join the resolved ``title`` on item ID; it is null for items not in the catalog."""
    joined = lookup_join(df, titles.select("item_id", "title"), "item_id", "left")
    return joined.select(*df.columns, "title")


def group_duplicate_films(catalog: DataFrame) -> DataFrame:
    """Map items sharing a year and full-title key to the lowest ID; empty keys are not grouped."""
    items = add_title_keys(catalog, "full_title").select("item_id", *MATCH_KEY)
    items = materialize(items)
    duplicate_groups = (
        items.filter(col("title_key") != "")
        .groupBy(MATCH_KEY)
        .agg(F.min("item_id").alias("kept_id"), count("*").alias("group_size"))
        .filter(col("group_size") > 1)
    )
    return lookup_join(items, duplicate_groups, MATCH_KEY, "left").select(
        "item_id",
        coalesce("kept_id", "item_id").alias("kept_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
    )


def title_match_coverage(
    titles: DataFrame, ratings: DataFrame, movies: DataFrame
) -> DataFrame:
    """Summarize title match status and graph coverage of films and ratings per release year."""
    graph_titles = movies.select("title").distinct().withColumn("in_graph", lit(True))
    rating_counts = ratings.groupBy("item_id").agg(count("*").alias("ratings"))
    items = (
        lookup_join(titles, graph_titles, "title", "left")
        .join(rating_counts, "item_id", "left")
        .fillna({"in_graph": False, "ratings": 0})
    )
    num_candidates = col("candidates")
    return items.groupBy("release_year").agg(
        count("*").alias("films"),
        count_if(num_candidates == 1).alias("matched"),
        count_if(num_candidates > 1).alias("ambiguous"),
        count_if(num_candidates == 0).alias("unmatched"),
        count_if("in_graph").alias("in_graph"),
        F.sum("ratings").alias("ratings"),
        F.sum(when(col("in_graph"), col("ratings")).otherwise(0)).alias(
            "ratings_in_graph"
        ),
    )


def suggest_title_matches(
    catalog: DataFrame, index: DataFrame, max_edits: int = 2, max_year_diff: int = 1
) -> DataFrame:
    """Find all canonical entries within the edit distance and year limits of unmatched items."""
    index = materialize(index)
    items = add_title_keys(add_title_keys(catalog), "full_title", "full_key")
    year_offset = explode(sequence(lit(-max_year_diff), lit(max_year_diff)))
    unmatched = materialize(
        lookup_join(items, index, MATCH_KEY, "left_anti")
        .select("item_id", "full_key", "release_year", year_offset.alias("shift"))
        .select("item_id", "full_key", try_add("release_year", "shift").alias("scope"))
    ).filter((col("full_key") != "") & col("scope").isNotNull())
    canonical = index.filter(col("title_key") != "").withColumnRenamed(
        "release_year", "scope"
    )
    fuzzy_matches = fuzzy_join_texts(
        unmatched.select("scope", col("full_key").alias("text")).distinct(),
        canonical.select("scope", col("title_key").alias("text")),
        max_edits,
    ).withColumnsRenamed({"left_text": "full_key", "right_text": "title_key"})
    suggestions = lookup_join(fuzzy_matches, canonical, ["scope", "title_key"])
    return lookup_join(unmatched, suggestions, ["scope", "full_key"]).select(
        "item_id",
        col("scope").alias("canonical_year"),
        col("title_key").alias("canonical_key"),
        col("title").alias("canonical_title"),
        "edits",
    )
