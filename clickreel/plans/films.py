"""Queries that parse the film files, reconcile titles and summarize ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickreel.functions.sampling import DEFAULT_SEED
from clickreel.jobs import films
from clickreel.operators import ratings, titles
from clickreel.plans import inputs
from clickreel.recommender.biases import fit_biases
from clickreel.recommender.evaluation import baseline_errors
from clickreel.recommender.overlap import find_similar_items_by_fans
from clickreel.sinks.exports import read_title_scores
from clickreel.sources import film_lines
from clickreel.sources.dataset import read_for_parsing
from clickreel.sources.validation import OnError, accepted


def ingest_catalog(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Parse the catalog file into a typed table with a match key for each title."""
    store = inputs.store(spark, data_dir, out)
    store.apply(
        "catalog",
        films.ingest_catalog,
        inputs.text_file(spark, data_dir, "catalog_lines"),
    )
    return store.read(films.CATALOG)


def ingest_canonical_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the canonical list into one row per line, with its title, year and match key."""
    lines = inputs.text_file(spark, data_dir, "canonical_lines")
    return titles.add_title_keys(film_lines.parse_canonical_titles(lines))


def ingest_ratings(
    spark: SparkSession, data_dir: str, on_error: OnError = "drop"
) -> DataFrame:
    """Parse the ratings file into typed rows; missing or invalid dates become null."""
    parsed = film_lines.parse_ratings(inputs.text_file(spark, data_dir, "rating_lines"))
    return accepted(parsed, on_error).select(
        "line_no", "user_id", "item_id", "rating", "day"
    )


def ingest_scoring_pairs(
    spark: SparkSession, data_dir: str, user_first: bool = True
) -> DataFrame:
    """Parse the file of user-item scoring pairs into typed rows."""
    lines = inputs.text_file(spark, data_dir, "pair_lines")
    pairs = accepted(film_lines.parse_scoring_pairs(lines, user_first))
    return pairs.select("line_no", "user_id", "item_id")


def quarantine_film_lines(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    on_error: OnError = "drop",
) -> DataFrame:
    """Quarantine invalid catalog, rating and scoring pair lines with their rejection reasons."""
    parsed_by_source = {
        "catalog": film_lines.parse_catalog(
            read_for_parsing(spark, data_dir, "catalog_lines")
        ),
        "ratings": film_lines.parse_ratings(
            read_for_parsing(spark, data_dir, "rating_lines")
        ),
        "pairs": film_lines.parse_scoring_pairs(
            read_for_parsing(spark, data_dir, "pair_lines")
        ),
    }
    store = inputs.store(spark, data_dir, out)
    store.apply("quarantine", films.quarantine_lines, parsed_by_source, on_error)
    return store.read(films.QUARANTINE)


def index_canonical_titles(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Index canonical titles by year and match key, with counts that identify ambiguous entries."""
    store = inputs.store(spark, data_dir, out)
    lines = inputs.text_file(spark, data_dir, "canonical_lines")
    store.apply("canonical_index", films.index_canonical_titles, lines)
    return store.read(films.CANONICAL_INDEX)


def reconcile_film_titles(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    keep_commas: bool = False,
) -> DataFrame:
    """Resolve each catalog film to its canonical title when exactly one entry matches."""
    catalog = inputs.text_file(spark, data_dir, "catalog_lines")
    canonical = inputs.text_file(spark, data_dir, "canonical_lines")
    store = inputs.store(spark, data_dir, out)
    store.apply("titles", films.reconcile_titles, catalog, canonical, keep_commas)
    return store.read(films.TITLES)


def title_match_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report title match coverage of the catalog and its ratings per release year."""
    resolved = inputs.titles(spark, data_dir)
    movies = inputs.graph(spark, data_dir).movies
    return titles.title_match_coverage(
        resolved, inputs.ratings(spark, data_dir), movies
    )


def suggest_title_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest canonical titles for films unmatched due to a typo, comma or off-by-one year."""
    catalog = inputs.catalog(spark, data_dir)
    index = inputs.canonical_index(spark, data_dir)
    return titles.suggest_title_matches(catalog, index)


def group_duplicate_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map duplicate catalog entries to a single ID so their ratings can be combined."""
    return titles.group_duplicate_films(inputs.catalog(spark, data_dir))


def split_ratings(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    weights: tuple[float, float] = films.DEFAULT_WEIGHTS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Parse the ratings file and store a deterministic train/test split."""
    store = inputs.store(spark, data_dir, out)
    lines = inputs.text_file(spark, data_dir, "rating_lines")
    store.apply("ratings", films.add_ratings, lines, weights, seed)
    return store.read(films.TRAIN_RATINGS).union(store.read(films.TEST_RATINGS))


def sample_user_ratings(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    users: DataFrame | None = None,
) -> DataFrame:
    """Export a small sample of observed ratings with titles for all users, or only ``users``."""
    store = inputs.store(spark, data_dir, out)
    resolved = inputs.titles(spark, data_dir)
    store.refresh(
        films.sample_ratings, inputs.ratings(spark, data_dir), resolved, users
    )
    return store.read(films.RATING_SAMPLES)


def export_title_scores(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Export each user's rating sample and read back the ``title (rating)`` lines."""
    store = inputs.store(spark, data_dir, out)
    sample_user_ratings(spark, data_dir, store.root)
    return read_title_scores(spark, store.note(films.RATING_SAMPLE_EXPORT))


def film_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each film's resolved title, rating count, distinct rater count and mean rating."""
    resolved = inputs.titles(spark, data_dir)
    return ratings.film_rating_summary(inputs.ratings(spark, data_dir), resolved)


def audit_scoring_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each pair can be scored, both as given and with user and item IDs swapped."""
    train = ratings.side(
        ratings.split_ratings(inputs.ratings(spark, data_dir)), "train"
    )
    return ratings.audit_scoring_pairs(
        inputs.read_scoring_pairs(spark, data_dir), train
    )


def baseline_rating_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute test RMSE for the global, item and user mean baselines."""
    return baseline_errors(ratings.split_ratings(inputs.ratings(spark, data_dir)))


def fit_rating_biases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jointly fit film and user biases relative to the mean training rating."""
    return fit_biases(
        ratings.side(ratings.split_ratings(inputs.ratings(spark, data_dir)), "train")
    )


def similar_films_by_fans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most similar films for each film, by Jaccard similarity of their fans."""
    return find_similar_items_by_fans(inputs.ratings(spark, data_dir))
