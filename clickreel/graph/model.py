"""Film graph data model, backed by four DataFrames."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnan

from clickreel.operators.joins import lookup_join, matching

HIGH_RATING_THRESHOLD = 4.0


def has_min_stars(min_stars: float = HIGH_RATING_THRESHOLD) -> Column:
    """Check ``stars >= min_stars``, excluding NaN, which Spark orders above every number."""
    return (col("stars") >= min_stars) & ~isnan("stars")


@dataclass(frozen=True)
class FilmGraph:
    """Film and person vertices, with credit and rating edges pointing to films.

    ``movies`` is (movie_id, title), ``people`` is (person_id, person_name), ``credits`` is
    (person_id, movie_id, credit_kind) and ``rated`` is (edge_id, user_id, movie_id, stars).
    Edges may be duplicated and may reference missing vertices.
    """

    movies: DataFrame
    people: DataFrame
    credits: DataFrame
    rated: DataFrame

    def acts_in(self, name: str | None = None) -> DataFrame:
        """Return distinct (actor_id, movie_id) rows, optionally filtered by actor name."""
        return self._credited("ACTS_IN", "actor_id", name)

    def directed(self, name: str | None = None) -> DataFrame:
        """Return distinct (director_id, movie_id) rows, optionally filtered by director name."""
        return self._credited("DIRECTED", "director_id", name)

    def rated_at_least(self, stars: float = HIGH_RATING_THRESHOLD) -> DataFrame:
        """Return the edges with a rating of at least ``stars``."""
        return self.rated.filter(has_min_stars(stars))

    def rated_above(self, stars: float = HIGH_RATING_THRESHOLD) -> DataFrame:
        """Return the edges with a rating strictly greater than ``stars``."""
        return self.rated_at_least(stars).filter(col("stars") > stars)

    def named(self, df: DataFrame, id_column: str, name: str | None) -> DataFrame:
        """Filter ``df`` to people with the given name, or return all rows if ``name`` is None."""
        if name is None:
            return df
        people = self.people.filter(col("person_name") == name).select("person_id")
        return matching(df, people.toDF(id_column), id_column)

    def with_name(self, df: DataFrame, role: str) -> DataFrame:
        """Add ``<role>_name`` by joining on ``<role>_id``; null if the person is missing."""
        people = self.people.select("person_id", "person_name").toDF(
            f"{role}_id", f"{role}_name"
        )
        return lookup_join(df, people, f"{role}_id", "left")

    def with_title(self, df: DataFrame) -> DataFrame:
        """Add ``title`` by joining on ``movie_id``; null if the film is missing."""
        return lookup_join(
            df, self.movies.select("movie_id", "title"), "movie_id", "left"
        )

    def _credited(
        self, credit_kind: str, id_column: str, name: str | None
    ) -> DataFrame:
        credits = self.credits.filter(col("credit_kind") == credit_kind)
        edges = credits.select(col("person_id").alias(id_column), "movie_id")
        return self.named(edges, id_column, name).distinct()
