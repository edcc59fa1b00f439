"""Iterative algorithms that propagate values between titles and users.

The ratings are partitioned by user once and cached. Each iteration joins in the title values,
computes each user's value within its partition, and shuffles only partial sums per title.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame

from kindred.operators.relational import summarise
from kindred.operators.user_based import mark_seen
from kindred.runtime import (
    broadcast_if_within_limit,
    cached,
    checkpoint,
    repartition_by_keys,
)

_USER_WINDOW = "OVER (PARTITION BY user_name)"


def run_random_walk(
    ratings: DataFrame,
    profile: DataFrame,
    iterations: int = 10,
    restart_prob: float = 0.15,
) -> DataFrame:
    """Run a random walk with restart from the profile's titles.

    Each step moves from a title to one of its users and then to one of that user's titles. With
    probability ``restart_prob``, the walk restarts from the profile instead. Returns
    ``(anime_id, mass)`` for the titles reached outside the profile.
    """
    with _cache_by_user(
        mark_seen(ratings.select("user_name", "anime_id"), profile)
    ) as edges:
        title_cols = ["anime_id", "in_profile"]
        titles = checkpoint(summarise(edges, title_cols, users="count(*)"))
        title_count, seed_count = titles.selectExpr(
            "count(*)", "count_if(in_profile)"
        ).first()
        initial_mass_expr = f"if(in_profile, 1 / {max(seed_count, 1)}, 0)"
        titles = titles.selectExpr("*", f"{initial_mass_expr} AS mass")
        for _ in range(iterations):
            contributions = titles.selectExpr("anime_id", "mass / users AS sent")
            mass_to_users = edges.join(
                broadcast_if_within_limit(contributions, title_count), "anime_id"
            )
            mass_to_titles = mass_to_users.selectExpr(
                *title_cols, f"avg(sent) {_USER_WINDOW} AS back"
            )
            mass_expr = f"(1 - {restart_prob}D) * sum(back) + {restart_prob}D * {initial_mass_expr}"
            titles = checkpoint(
                summarise(mass_to_titles, title_cols, users="count(*)", mass=mass_expr)
            )
    return titles.filter("mass > 0 AND NOT in_profile").select("anime_id", "mass")


@dataclass(frozen=True)
class Biases:
    """Baseline model of a score as the global ``mean`` plus a user bias and a title bias."""

    mean: float
    users: DataFrame
    titles: DataFrame

    def report(self) -> DataFrame:
        """Return user means adjusted for title bias and title means adjusted for user bias."""
        metrics = ["rating_count", f"{self.mean!r}D + bias AS adjusted_mean"]
        users = self.users.selectExpr(
            "'user' AS kind", "user_name AS subject", *metrics
        )
        return users.union(
            self.titles.selectExpr("'title'", "string(anime_id)", *metrics)
        )


def fit_biases(ratings: DataFrame, iterations: int = 10, damping: float = 5) -> Biases:
    """Alternately fit title and user biases. ``damping`` shrinks low-count biases toward 0."""
    with _cache_by_user(ratings) as cached_ratings:
        mean, title_count = cached_ratings.selectExpr(
            "coalesce(avg(score), 0)", "count(DISTINCT anime_id)"
        ).first()
        centred = cached_ratings.selectExpr(
            "user_name", "anime_id", f"score - {mean!r}D AS excess"
        )

        def fit_bias(df: DataFrame, key: str) -> DataFrame:
            bias_expr = f"sum(excess - bias) / (count(*) + {damping})"
            return checkpoint(
                summarise(df, [key], rating_count="count(*)", bias=bias_expr)
            )

        user_bias_expr = f"sum(excess - bias) {_USER_WINDOW} / (count(*) {_USER_WINDOW} + {damping}) AS bias"
        titles = fit_bias(centred.selectExpr("*", "0 AS bias"), "anime_id")
        for _ in range(iterations - 1):
            joined = centred.join(
                broadcast_if_within_limit(titles, title_count), "anime_id"
            )
            titles = fit_bias(
                joined.selectExpr("anime_id", "excess", user_bias_expr), "anime_id"
            )
        users = fit_bias(
            centred.join(broadcast_if_within_limit(titles, title_count), "anime_id"),
            "user_name",
        )
    return Biases(mean, users, titles)


@contextmanager
def _cache_by_user(df: DataFrame) -> Iterator[DataFrame]:
    with cached(
        repartition_by_keys(df, "user_name").sortWithinPartitions("user_name")
    ) as cached_df:
        # Downstream plans can use the partitioning and sort order only once the cache is populated.
        cached_df.count()
        yield cached_df
