"""Evaluate suggestion quality, parameter sensitivity and drift over time."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import array_position, col, explode, lit, row_number

from kindred.functions.similarity import MEASURES
from kindred.operators.merging import score_history
from kindred.operators.neighbours import (
    NEIGHBOUR_COUNT,
    join_co_ratings,
    find_neighbours,
    nearest,
    select_nearest_per_profile,
    get_neighbour_ratings,
    compute_overlap_sums,
    with_similarity,
)
from kindred.operators.ranking import rank_all
from kindred.operators.relational import scalar, summarise
from kindred.operators.user_based import (
    SUGGESTION_COUNT,
    order_by_rating,
    select_top_titles,
    rate_titles_per_profile,
    sum_title_weights,
    filter_unseen,
    compute_weight_shares,
)
from kindred.runtime import (
    broadcast_if_within_limit,
    checkpoint,
    force_shuffle_join,
    repartition_by_keys,
)
from kindred.schemas import PROFILE_KEY, RATING_KEY


def sweep_neighbour_counts(
    ratings: DataFrame,
    profile: DataFrame,
    counts: Sequence[int] = (10, 100, 1_000, 10_000),
) -> DataFrame:
    """Return the top titles per neighbour count ``k``, from one search at the largest count."""
    neighbour_ratings = get_neighbour_ratings(
        ratings, find_neighbours(ratings, profile, count=max(counts))
    )
    ratings_by_k = neighbour_ratings.withColumn("k", explode(lit(list(counts)))).filter(
        "rank <= k"
    )
    return select_top_titles(
        compute_weight_shares(ratings_by_k, profile, ["k"]), by=["k"]
    )


def compare_measures(
    ratings: DataFrame, profile: DataFrame, neighbour_count: int = NEIGHBOUR_COUNT
) -> DataFrame:
    """Return each title's rank under every similarity measure, or null where it is not a candidate.

    All measures share the same two passes over the ratings.
    """
    overlap_sums = compute_overlap_sums(join_co_ratings(ratings, profile))
    neighbours_by_measure = (
        nearest(with_similarity(overlap_sums, measure), neighbour_count).selectExpr(
            f"'{name}' AS measure", "user_name", "similarity"
        )
        for name, measure in MEASURES.items()
    )
    neighbours = checkpoint(reduce(DataFrame.union, neighbours_by_measure))
    hinted_neighbours = broadcast_if_within_limit(
        neighbours, len(MEASURES) * neighbour_count
    )
    divisor_cases = " ".join(
        f"WHEN '{name}' THEN {MEASURES[name].divisor}" for name in MEASURES
    )
    scored = (
        sum_title_weights(
            get_neighbour_ratings(ratings, hinted_neighbours), ["measure"]
        )
        .selectExpr("*", "sum(weight) OVER (PARTITION BY measure) AS total_weight")
        .join(
            summarise(neighbours, ["measure"], total_similarity="sum(similarity)"),
            "measure",
        )
        .selectExpr(
            "*", f"try_divide(weight, CASE measure {divisor_cases} END) AS rating"
        )
    )
    ranked = rank_all(filter_unseen(scored, profile), order_by_rating(), ["measure"])
    rank_exprs = {
        f"{name}_rank": f"max(rank) FILTER (WHERE measure = '{name}')"
        for name in MEASURES
    }
    return summarise(ranked, ["anime_id"], **rank_exprs)


def suggestions_by_day(
    base: DataFrame,
    events: DataFrame,
    profile: DataFrame,
    neighbour_count: int = NEIGHBOUR_COUNT,
) -> DataFrame:
    """Return the top titles after each day's upsert, with their rank from the previous day.

    All days are read from a single ratings history, which avoids rebuilding the base for each day.
    """
    event_dates = sorted(day for (day,) in events.select("dt").distinct().collect())
    date_array = lit(event_dates).cast("array<date>")
    is_valid_on_date = "(valid_from > dt OR valid_to <= dt) IS NOT TRUE"
    history = checkpoint(score_history(base, events).drop("version_no"))

    co_ratings = repartition_by_keys(join_co_ratings(history, profile), "user_name")
    daily_co_ratings = co_ratings.withColumn("dt", explode(date_array)).filter(
        is_valid_on_date
    )
    similarities = with_similarity(compute_overlap_sums(daily_co_ratings, ["dt"]))
    neighbours = select_nearest_per_profile(similarities, ["dt"], neighbour_count)
    neighbour_ratings = get_neighbour_ratings(history, neighbours, ["dt"]).filter(
        is_valid_on_date
    )
    top_titles = select_top_titles(
        compute_weight_shares(neighbour_ratings, profile, ["dt"]), by=["dt"]
    )

    window = "OVER (PARTITION BY anime_id ORDER BY day_no)"
    return top_titles.withColumn(
        "day_no", array_position(date_array, col("dt"))
    ).selectExpr(
        "dt",
        "anime_id",
        "rank",
        f"if(lag(day_no) {window} = day_no - 1, lag(rank) {window}, NULL) AS previous_rank",
        "rating",
    )


def leave_one_out(
    ratings: DataFrame, profiles: DataFrame, limit: int = SUGGESTION_COUNT
) -> DataFrame:
    """Hold out each profile's top-rated title and report its rank among the suggestions."""
    held_out = summarise(
        profiles,
        PROFILE_KEY,
        hidden_id="min_by(anime_id, struct(-score, anime_id))",
        titles="count(*)",
    ).filter("titles > 1")
    training_profiles = profiles.join(held_out, PROFILE_KEY).filter(
        "anime_id != hidden_id"
    )
    ranked = rate_titles_per_profile(
        ratings, training_profiles.select(profiles.columns)
    ).withColumn(
        "rank",
        row_number().over(Window.partitionBy(PROFILE_KEY).orderBy(*order_by_rating())),
    )
    outcomes = summarise(
        held_out.join(force_shuffle_join(ranked), PROFILE_KEY, "left"),
        ["profile_id", "hidden_id"],
        candidates="count(rank)",
        hidden_rank="max(rank) FILTER (WHERE anime_id = hidden_id)",
    )
    return outcomes.selectExpr("*", f"(hidden_rank <= {limit}) IS TRUE AS hit")


def new_completions(ratings: DataFrame, later_completions: DataFrame) -> DataFrame:
    """Return each known user's distinct, previously unrated titles in ``later_completions``.

    This compares two arrays per user, each bounded by the catalogue size. Ratings already
    partitioned by user are not shuffled. A null title counts as one title that nobody has rated.
    """
    titles = "collect_set(anime_id)"
    titles_with_null = (
        f"if(any(anime_id IS NULL), array_append({titles}, NULL), {titles})"
    )
    completed = summarise(later_completions, ["user_name"], done=titles_with_null)
    rated = summarise(ratings, ["user_name"], rated=titles)
    return completed.join(force_shuffle_join(rated), "user_name").selectExpr(
        "user_name", "explode(array_except(done, rated)) AS anime_id"
    )


def backtest(
    suggestions: Mapping[str, DataFrame],
    ground_truth: DataFrame,
    limit: int = SUGGESTION_COUNT,
) -> DataFrame:
    """Return each method's mean precision, recall and nDCG over the users in ``ground_truth``."""
    ideal_ranks = f"sequence(1, least(wanted, {limit}))"
    ideal_dcg = (
        f"reduce({ideal_ranks}, 0D, (total, place) -> total + 1 / log2(place + 1))"
    )
    metrics = {
        f"precision_at_{limit}": f"avg(hits / {limit})",
        f"recall_at_{limit}": "avg(hits / wanted)",
        f"ndcg_at_{limit}": f"avg(gain / {ideal_dcg})",
    }

    def evaluate_method(method: str, ranked_titles: DataFrame) -> DataFrame:
        user_stats = summarise(
            ground_truth.join(force_shuffle_join(ranked_titles), RATING_KEY, "left"),
            ["user_name"],
            wanted="count(*)",
            hits="count(rank)",
            gain="coalesce(sum(1 / log2(rank + 1)), 0)",
        )
        totals = {
            "method": f"'{method}'",
            "user_count": "count(*)",
            "hits": "nvl(sum(hits), 0)",
        }
        return summarise(user_stats, [], **totals, **metrics)

    return reduce(
        DataFrame.union, (evaluate_method(*item) for item in suggestions.items())
    )


def coverage(suggestions: DataFrame, popularity: DataFrame) -> DataFrame:
    """Return the distribution of ratings and suggestions across ``popularity`` deciles."""
    titles = popularity.withColumn("titles", scalar(popularity, "count(*)")).join(
        summarise(suggestions, ["anime_id"], times="count(*)"), "anime_id", "left"
    )
    deciles = summarise(
        titles.selectExpr("*", "int(1 + 10L * (rank - 1) DIV titles) AS decile"),
        ["decile"],
        title_count="count(*)",
        suggested_titles="count(times)",
        suggestion_count="coalesce(sum(times), 0)",
        raters="sum(raters)",
    )
    return deciles.selectExpr(
        "* EXCEPT (raters)",
        "raters / sum(raters) OVER () AS rating_share",
        "try_divide(suggestion_count, sum(suggestion_count) OVER ()) AS suggestion_share",
    )
