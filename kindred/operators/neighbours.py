"""Nearest-neighbour search for the users whose scores are most similar to a profile.

When ``by`` is given, the profile table holds multiple profiles keyed by those columns. Each is
evaluated independently, but all share the same passes over the ratings.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc_nulls_last, isnull

from kindred.functions.similarity import LOG_OVERLAP, SimilarityMeasure
from kindred.operators.ranking import Order, top_n, top_n_per_group, with_rank
from kindred.operators.relational import selective_join, summarise
from kindred.runtime import (
    broadcast_if_small,
    broadcast_if_within_limit,
    checkpoint,
    force_shuffle_join,
    repartition_by_keys,
    materialise_to_parquet,
)
from kindred.schemas import PROFILE_KEY

NEIGHBOUR_COUNT = 10_000
BANDS_PER_UNIT = 256


def join_co_ratings(
    ratings: DataFrame, profile: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Join ratings to the profile on ``anime_id``, adding each title's ``profile_score``."""
    profile_scores = profile.selectExpr(*by, "anime_id", "score AS profile_score")
    if by:
        return ratings.join(broadcast_if_small(profile_scores), "anime_id")
    return selective_join(ratings, profile_scores, "anime_id")


def compute_overlap_sums(
    co_ratings: DataFrame, by: Sequence[str] = (), number: str = "double"
) -> DataFrame:
    """Aggregate :func:`join_co_ratings` output into per-user sums for a :class:`SimilarityMeasure`.

    ``number`` is the SQL type used for the arithmetic. Doubles are exact for realistic scores and
    do not overflow on extreme ones.
    """
    return summarise(
        co_ratings,
        [*by, "user_name"],
        shared_titles="count(*)",
        dot_sum=f"sum({number}(score) * profile_score)",
        user_squares=f"sum({number}(score) * score)",
        profile_squares=f"sum({number}(profile_score) * profile_score)",
    )


def compute_overlap_sums_with_duplicates(
    ratings: DataFrame, profile: DataFrame
) -> DataFrame:
    """Compute the overlap sums for one profile, allowing duplicate titles on either side.

    Equivalent to :func:`compute_overlap_sums` over every pair of rating and profile row with the
    same title. The profile is pre-aggregated by title to avoid a many-to-many join.
    """
    profile_stats = summarise(
        profile,
        ["anime_id"],
        copies="count(*)",
        total="sum(double(score))",
        squares="sum(pow(score, 2))",
    )
    return summarise(
        selective_join(ratings, profile_stats, "anime_id"),
        ["user_name"],
        shared_titles="sum(copies)",
        dot_sum="sum(score * total)",
        user_squares="sum(double(score) * score * copies)",
        profile_squares="sum(squares)",
    )


def with_similarity(
    overlap_sums: DataFrame, measure: SimilarityMeasure = LOG_OVERLAP
) -> DataFrame:
    """Add ``similarity`` and its sort key ``closeness``. Higher values mean more similar."""
    return overlap_sums.selectExpr(
        "*", f"{measure.closeness} AS closeness", f"{measure.similarity} AS similarity"
    )


def nearest(users: DataFrame, count: int = NEIGHBOUR_COUNT) -> DataFrame:
    """Return the top ``count`` users ranked by ``closeness``, nulls last, ties broken by name."""
    return broadcast_if_within_limit(top_n(users, _order_by_closeness(), count), count)


def select_nearest_per_profile(
    users: DataFrame, by: Sequence[str], count: int = NEIGHBOUR_COUNT
) -> DataFrame:
    """Return the ``count`` nearest users per profile, ranked as in :func:`nearest`."""
    return select_nearest_candidates(
        select_candidates_per_profile(users, by, count), by, count
    )


def select_nearest_candidates(
    candidates: DataFrame, by: Sequence[str], count: int
) -> DataFrame:
    """Rank each profile's small set of ``candidates`` and keep the ``count`` nearest."""
    return with_rank(
        repartition_by_keys(candidates, *by), by, _order_by_closeness()
    ).filter(f"rank <= {count}")


def select_candidates_per_profile(
    users: DataFrame, by: Sequence[str], count: int
) -> DataFrame:
    """Select fewer than ``2 * count`` candidates per profile, including its ``count`` nearest.

    ``users`` is materialised once, and a similarity histogram locates the band containing the
    cutoff. All users above that band are kept. Ties can make the cutoff band arbitrarily large, so
    it is limited to its top ``count`` users.
    """
    band_expr = f"floor(nvl(similarity, -1e6) * {BANDS_PER_UNIT}) AS band"
    banded = materialise_to_parquet(users).selectExpr("*", band_expr)
    nearer_count_expr = f"sum(size) OVER (PARTITION BY {', '.join(by)} ORDER BY band DESC) - size AS nearer"
    histogram = summarise(banded, [*by, "band"], size="count(*)").selectExpr(
        "*", nearer_count_expr
    )
    top_bands = histogram.filter(f"nearer < {count}")
    cutoffs = checkpoint(
        summarise(top_bands, by, lowest_band="min(band)", crowd="min_by(size, band)")
    )
    profile_count, max_cutoff_size = cutoffs.selectExpr(
        "count(*)", "nvl(max(crowd), 0)"
    ).first()
    candidates = banded.join(
        broadcast_if_within_limit(cutoffs, profile_count), list(by)
    )
    if max_cutoff_size <= count:
        return candidates.filter("band >= lowest_band").select(users.columns)
    above_cutoff = candidates.filter("band > lowest_band").select(users.columns)
    at_cutoff = top_n_per_group(
        candidates.filter("band = lowest_band"), by, _order_by_closeness(), count
    )
    return above_cutoff.union(at_cutoff.select(users.columns))


def find_neighbours(
    ratings: DataFrame,
    profile: DataFrame,
    measure: SimilarityMeasure = LOG_OVERLAP,
    count: int = NEIGHBOUR_COUNT,
) -> DataFrame:
    """Find the ``count`` nearest users among those who share a title with the profile."""
    return nearest(
        with_similarity(
            compute_overlap_sums_with_duplicates(ratings, profile), measure
        ),
        count,
    )


def find_neighbours_per_profile(
    ratings: DataFrame, profiles: DataFrame, count: int = NEIGHBOUR_COUNT
) -> DataFrame:
    """Find the nearest users per ``profile_id``. Ratings partitioned by user are not shuffled."""
    overlap_sums = compute_overlap_sums(
        join_co_ratings(ratings, profiles, PROFILE_KEY), PROFILE_KEY
    )
    return select_nearest_per_profile(with_similarity(overlap_sums), PROFILE_KEY, count)


def get_neighbour_ratings(
    ratings: DataFrame, neighbours: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return all the neighbours' ratings, shared or not, with ``weight = score * similarity``."""
    if by:
        neighbour_ratings = ratings.join(force_shuffle_join(neighbours), "user_name")
    else:
        neighbour_ratings = selective_join(ratings, neighbours, "user_name")
    # Adding zero normalises -0.0 to 0.0.
    return neighbour_ratings.selectExpr("*", "score * similarity + 0 AS weight")


def _order_by_closeness() -> Order:
    return [desc_nulls_last("closeness"), isnull("user_name"), "user_name"]
