"""User-based collaborative filtering: rate the titles that a profile's neighbours have scored."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from kindred.functions.numbers import rounded_sort_key, ratio
from kindred.functions.scores import VALID_SCORE_SQL, clamp_to_scale
from kindred.functions.similarity import LOG_OVERLAP, SimilarityMeasure
from kindred.operators.neighbours import (
    NEIGHBOUR_COUNT,
    join_co_ratings,
    select_candidates_per_profile,
    find_neighbours,
    find_neighbours_per_profile,
    select_nearest_candidates,
    nearest,
    get_neighbour_ratings,
    compute_overlap_sums,
    with_similarity,
)
from kindred.operators.ranking import (
    TIE_DECIMALS,
    Order,
    order_descending,
    top_n_per_group,
)
from kindred.operators.relational import scalar, summarise
from kindred.runtime import (
    broadcast_if_small,
    broadcast_if_within_limit,
    checkpoint,
    force_shuffle_join,
    repartition_by_keys,
)
from kindred.schemas import PROFILE_KEY

SUGGESTION_COUNT = 15
RATING_DECIMALS = 12


def rate_titles(
    ratings: DataFrame,
    profile: DataFrame,
    measure: SimilarityMeasure = LOG_OVERLAP,
    neighbour_count: int = NEIGHBOUR_COUNT,
    eager: bool = False,
) -> DataFrame:
    """``(anime_id, rating)`` for every title that a neighbour has and the profile lacks.

    It takes two scans of the ratings. The first shuffles only the profile's titles, and the
    second only the neighbours' lists. With ``eager`` the first runs at once and its neighbours are
    stored, so that the users are not ranked again for each use of them.
    """
    neighbours = find_neighbours(ratings, profile, measure, neighbour_count)
    if eager:
        neighbours = broadcast_if_within_limit(checkpoint(neighbours), neighbour_count)
    return rate_by_neighbours(ratings, neighbours, profile, measure)


def rate_by_neighbours(
    ratings: DataFrame,
    neighbours: DataFrame,
    profile: DataFrame,
    measure: SimilarityMeasure = LOG_OVERLAP,
) -> DataFrame:
    """The second half of :func:`rate_titles`. ``ratings`` need hold only the neighbours' lists."""
    sums = sum_title_weights(get_neighbour_ratings(ratings, neighbours))
    if measure.divisor == "total_weight":
        divisor = scalar(sums, "sum(weight)")
    else:
        divisor = scalar(neighbours, "sum(similarity)")
    return filter_unseen(sums, profile).select(
        "anime_id", ratio("weight", divisor).alias("rating")
    )


def rate_titles_per_profile(
    ratings: DataFrame, profiles: DataFrame, neighbour_count: int = NEIGHBOUR_COUNT
) -> DataFrame:
    """:func:`rate_titles` for each ``profile_id`` in ``profiles``, from the same two scans.

    Each profile is sent the lists of its few contenders, and the cut, the sums and the ranks that
    follow need no further shuffle.
    """
    profiles = broadcast_if_small(profiles)
    shared = repartition_by_keys(
        ratings.join(profiles, "anime_id", "left_semi"), "user_name"
    )
    pairs = shared.join(
        profiles.withColumnRenamed("score", "profile_score"), "anime_id"
    )
    users = with_similarity(compute_overlap_sums(pairs, PROFILE_KEY))
    users = users.select(*PROFILE_KEY, "user_name", "closeness", "similarity")
    contenders = select_candidates_per_profile(users, PROFILE_KEY, neighbour_count)

    names = broadcast_if_small(contenders.select("user_name").distinct())
    theirs = repartition_by_keys(
        ratings.join(names, "user_name", "left_semi"), "user_name"
    )
    lists = summarise(
        theirs, ["user_name"], entries="collect_list(struct(anime_id, score))"
    )
    sent = lists.join(force_shuffle_join(contenders), "user_name")
    rated = select_nearest_candidates(sent, PROFILE_KEY, neighbour_count).selectExpr(
        "*", "inline(entries)"
    )
    return compute_weight_shares(
        rated.selectExpr("*", "score * similarity weight"), profiles, PROFILE_KEY
    )


def sum_title_weights(weighted: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The summed ``weight`` of each title."""
    return summarise(weighted, [*by, "anime_id"], weight="sum(weight)")


def compute_weight_shares(
    weighted: DataFrame, profile: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Rate each unseen title by its share of all the weight in its group, seen titles included."""
    share = ratio("weight", F.sum("weight").over(Window.partitionBy(*by)))
    rated = sum_title_weights(weighted, by).select(
        *by, "anime_id", share.alias("rating")
    )
    return filter_unseen(rated, profile)


def mark_seen(rows: DataFrame, profile: DataFrame) -> DataFrame:
    """Add ``in_profile``: whether the row's profile has the row's title."""
    keys = [column for column in profile.columns if column != "score"]
    marked = rows.join(summarise(profile, keys, in_profile="true"), keys, "left")
    return marked.selectExpr(*rows.columns, "in_profile IS NOT NULL AS in_profile")


def filter_unseen(rows: DataFrame, profile: DataFrame) -> DataFrame:
    """The rows whose title the profile lacks.

    An anti-join would be pushed below the sums per title, which a total over all titles could
    then no longer share.
    """
    return mark_seen(rows, profile).filter("NOT in_profile").drop("in_profile")


def order_by_rating(rating: str = "rating") -> Order:
    """The order in which titles are suggested."""
    return order_descending(rating, "anime_id", RATING_DECIMALS)


def select_top_titles(
    rated: DataFrame, limit: int = SUGGESTION_COUNT, by: Sequence[str] = ()
) -> DataFrame:
    """The ``limit`` titles with the highest rating, as ``(*by, anime_id, rank, rating)``."""
    return top_n_per_group(rated, by, order_by_rating(), limit).select(
        *by, "anime_id", "rank", "rating"
    )


def deduplicate_by_family(rated: DataFrame, families: DataFrame) -> DataFrame:
    """Keep only the best title of each ``family_id``. A title without a family is its own."""
    grouped = rated.join(families, "anime_id", "left").selectExpr(
        *rated.columns, "coalesce(family_id, anime_id) AS family"
    )
    return top_n_per_group(grouped, ["family"], order_by_rating(), 1).select(
        rated.columns
    )


def compute_weighted_scores(
    ratings: DataFrame, profile: DataFrame, neighbour_count: int = NEIGHBOUR_COUNT
) -> DataFrame:
    """The evidence behind :func:`rate_titles`: each neighbour's ratings and their weights."""
    weighted = get_neighbour_ratings(
        ratings, find_neighbours(ratings, profile, count=neighbour_count)
    )
    share = ratio("weight", scalar(weighted, "sum(weight)")).alias("weight_share")
    return mark_seen(
        weighted.select("user_name", "anime_id", "score", "weight", share), profile
    )


def explain_suggestions(
    ratings: DataFrame,
    profiles: DataFrame,
    limit: int = 5,
    neighbour_count: int = NEIGHBOUR_COUNT,
) -> DataFrame:
    """For each profile and suggested title, the neighbours who gave it the most weight."""
    ratings = repartition_by_keys(checkpoint(ratings), "user_name")
    neighbours = find_neighbours_per_profile(ratings, profiles, neighbour_count)
    neighbours = checkpoint(
        neighbours.select("profile_id", "user_name", "shared_titles", "similarity")
    )
    weighted = get_neighbour_ratings(ratings, neighbours, PROFILE_KEY)
    suggested = select_top_titles(
        compute_weight_shares(weighted, profiles, PROFILE_KEY), by=PROFILE_KEY
    )

    suggestion = ["profile_id", "anime_id"]
    suggested = broadcast_if_small(
        suggested.filter("rating IS NOT NULL").select(suggestion)
    )
    support = weighted.filter("weight > 0").join(suggested, suggestion)
    share = ratio("weight", F.sum("weight").over(Window.partitionBy(suggestion)))
    support = support.withColumn("weight_share", share)
    return top_n_per_group(
        support, suggestion, order_descending("weight", "user_name"), limit
    ).select(*suggestion, "user_name", "rank", "score", "shared_titles", "weight_share")


def predict_mean_centred(
    ratings: DataFrame,
    profile: DataFrame,
    neighbour_count: int = NEIGHBOUR_COUNT,
    min_shared_titles: int = 5,
    min_neighbours: int = 3,
) -> DataFrame:
    """Predict the profile's own scores from how far its neighbours stray from their own means.

    Neighbours are the users whose scores correlate best with the profile's, so a harsh and a
    generous user with the same taste say the same. Only scores from 1 to 10 count.
    """
    scored = ratings.filter(VALID_SCORE_SQL)
    own = profile.filter(VALID_SCORE_SQL)
    # Whole-number moments tell an exact zero from a tiny positive correlation.
    moments = summarise(
        join_co_ratings(scored, own).withColumnsRenamed(
            {"score": "r", "profile_score": "m"}
        ),
        ["user_name"],
        shared_titles="count(*)",
        together="count(*) * sum(r * m) - sum(r) * sum(m)",
        theirs="count(*) * sum(r * r) - sum(r) * sum(r)",
        mine="count(*) * sum(m * m) - sum(m) * sum(m)",
    )
    correlated = (
        moments.filter(f"shared_titles >= {min_shared_titles} AND together > 0")
        .selectExpr("user_name", "together / sqrt(double(theirs) * mine) AS similarity")
        .withColumn("closeness", rounded_sort_key("similarity", TIE_DECIMALS))
    )
    deviations = get_neighbour_ratings(
        scored, nearest(correlated, neighbour_count)
    ).selectExpr(
        "anime_id",
        "similarity",
        "score - avg(score) OVER (PARTITION BY user_name) AS deviation",
    )
    titles = summarise(
        deviations,
        ["anime_id"],
        neighbour_count="count(*)",
        lift="sum(similarity * deviation) / sum(similarity)",
    )
    predicted = clamp_to_scale(scalar(own, "avg(score)") + col("lift"))
    return filter_unseen(
        titles.filter(f"neighbour_count >= {min_neighbours}"), profile
    ).select("anime_id", "neighbour_count", predicted.alias("predicted"))


def predict_slope_one(
    ratings: DataFrame,
    profiles: DataFrame,
    limit: int = SUGGESTION_COUNT,
    min_voters: int = 5,
) -> DataFrame:
    """Suggest titles by how much higher users scored them than the profile's own titles.

    Each profile title i and user with both i and j votes "the profile's score for i, plus the
    user's for j, minus the user's for i" on title j (Lemire and Maclachlan, 2005). A user's votes
    add up to a count and an offset that do not depend on j, so no pairs of titles are formed.
    """
    scored = repartition_by_keys(ratings.filter(VALID_SCORE_SQL), "user_name")
    voters = summarise(
        join_co_ratings(scored, profiles.filter(VALID_SCORE_SQL), PROFILE_KEY),
        ["profile_id", "user_name"],
        shared_titles="count(*)",
        total_offset="sum(profile_score - score)",
    )
    predictions = summarise(
        scored.join(force_shuffle_join(voters), "user_name"),
        ["profile_id", "anime_id"],
        voters="count(*)",
        votes="sum(shared_titles)",
        predicted="sum(total_offset + shared_titles * score) / sum(shared_titles)",
    )
    candidates = filter_unseen(predictions.filter(f"voters >= {min_voters}"), profiles)
    best = top_n_per_group(
        candidates, PROFILE_KEY, order_descending("predicted", "anime_id"), limit
    )
    return best.select("profile_id", "anime_id", "rank", "votes", "predicted")
