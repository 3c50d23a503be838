"""Join ratings to film directors while limiting fan-out."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from clickreel.operators.joins import lookup_join, union_all
from clickreel.storage.scratch import materialize_with_count

LARGE_CREW_THRESHOLD = 16

FAN_KEYS = ["director_id", "user_id"]
_CREDIT_KEYS = ["director_id", "movie_id"]


@dataclass(frozen=True)
class Filmographies:
    """Directors' films, with at most one per director flagged as deferred (``aside``).

    Joining an anthology with many directors and raters would produce their Cartesian product.
    To limit this fan-out, each director's film with the largest such crew is deferred: it is only
    looked up for users who have also rated another film by that director.
    """

    films: DataFrame
    any_aside: bool

    @classmethod
    def of(
        cls, directed: DataFrame, large_crew_threshold: int = LARGE_CREW_THRESHOLD
    ) -> Filmographies:
        """Build filmographies from distinct (director_id, movie_id) rows, flagging deferrals."""
        large_crews = (
            directed.groupBy("movie_id")
            .count()
            .filter(col("count") > large_crew_threshold)
        )
        largest_crew_film = F.max(struct("count", "movie_id"))["movie_id"].alias(
            "movie_id"
        )
        deferred_films, deferred_count = materialize_with_count(
            lookup_join(directed, large_crews, "movie_id")
            .groupBy("director_id")
            .agg(largest_crew_film)
        )
        if not deferred_count:
            return cls(directed.withColumn("aside", lit(False)), any_aside=False)
        flagged_films = directed.join(
            deferred_films.withColumn("aside", lit(True)), _CREDIT_KEYS, "left"
        )
        return cls(flagged_films.fillna(False, "aside"), any_aside=True)

    def join(self, ratings: DataFrame, fans: DataFrame | None = None) -> DataFrame:
        """Repeat each of the distinct (user_id, movie_id) rows for the film's directors.

        A director and user have all their rows, or none if their only film is the one set aside.
        If distinct ``fans`` are given, it is those pairs that have all their rows.
        """
        direct_matches = lookup_join(
            ratings, self.films.filter("NOT aside"), "movie_id"
        )
        if not self.any_aside:
            return direct_matches
        fans = (
            direct_matches.select(FAN_KEYS).distinct()
            if fans is None
            else fans.select(FAN_KEYS)
        )
        deferred_candidates = lookup_join(
            fans, self.films.filter("aside"), "director_id"
        )
        return union_all(
            direct_matches,
            lookup_join(deferred_candidates, ratings, ["user_id", "movie_id"]),
        )
