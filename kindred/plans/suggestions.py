"""Queries that recommend titles and expose the similarities and weights behind them."""

from pyspark.sql import DataFrame, SparkSession

from kindred.functions.similarity import COSINE, LOG_COSINE
from kindred.jobs.daily import store_suggestions
from kindred.operators import item_based, user_based
from kindred.operators.all_users import suggest_for_all_users
from kindred.operators.baskets import find_title_families
from kindred.operators.copied_lists import (
    find_duplicate_list_rings,
    drop_duplicate_lists,
)
from kindred.operators.neighbours import (
    join_co_ratings,
    find_neighbours_per_profile,
    compute_overlap_sums,
    compute_overlap_sums_with_duplicates,
    with_similarity,
)
from kindred.operators.propagation import run_random_walk
from kindred.operators.title_stats import count_raters, rank_by_popularity
from kindred.plans.inputs import Inputs
from kindred.runtime import broadcast_if_small, repartition_by_keys
from kindred.schemas import PROFILE_KEY
from kindred.sources.warehouse import Warehouse


def recommend_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a log-cosine rating for every unseen title, using the uncleaned warehouse tables."""
    return store_suggestions(Inputs(spark, data_dir).warehouse())


def similarity_log_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's log-overlap similarity to the profile, with the underlying sums."""
    inputs = Inputs(spark, data_dir)
    sums = compute_overlap_sums(
        join_co_ratings(inputs.ratings(), inputs.profile()), number="bigint"
    )
    return with_similarity(sums).drop("closeness")


def similarity_log_cosine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's log-cosine similarity to the profile, using the uncleaned tables."""
    inputs = Inputs(spark, data_dir)
    sums = compute_overlap_sums_with_duplicates(
        inputs.table("completed_list"), inputs.table("my_completed_list")
    )
    return with_similarity(sums, LOG_COSINE).selectExpr(
        "user_name", "shared_titles AS pair_count", "similarity"
    )


def top_k_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nearest neighbours of each submitted profile, ranked by similarity."""
    inputs = Inputs(spark, data_dir)
    ratings = repartition_by_keys(inputs.ratings(), "user_name")
    neighbours = find_neighbours_per_profile(ratings, inputs.profiles())
    return neighbours.select("profile_id", "user_name", "rank", "similarity")


def weighted_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rating by the profile's neighbours, with its weight and share of total weight."""
    inputs = Inputs(spark, data_dir)
    return user_based.compute_weighted_scores(inputs.ratings(), inputs.profile())


def recommend_cosine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 titles using plain cosine weights, which favour the closest neighbours."""
    inputs = Inputs(spark, data_dir)
    rated_titles = user_based.rate_titles(inputs.ratings(), inputs.profile(), COSINE)
    return user_based.select_top_titles(rated_titles)


def recommend_diverse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 titles using log-overlap similarity, at most one per family of sequels."""
    inputs = Inputs(spark, data_dir)
    rated_titles = user_based.rate_titles(inputs.ratings(), inputs.profile())
    return user_based.select_top_titles(
        user_based.deduplicate_by_family(
            rated_titles, find_title_families(inputs.shards())
        )
    )


def recommend_without_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 titles using log-overlap similarity, after deduplicating copied lists."""
    inputs = Inputs(spark, data_dir)
    ratings = inputs.stored_ratings()
    deduplicated = drop_duplicate_lists(
        ratings, broadcast_if_small(find_duplicate_list_rings(ratings))
    )
    return user_based.select_top_titles(
        user_based.rate_titles(deduplicated, inputs.profile())
    )


def recommend_many(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute and store the top 15 titles for every submitted profile in a single run."""
    inputs = Inputs(spark, data_dir)
    rated_titles = user_based.rate_titles_per_profile(
        inputs.ratings(), inputs.profiles()
    )
    top_titles = user_based.select_top_titles(rated_titles, by=PROFILE_KEY)
    return Warehouse.scratch(spark).store("profile_suggestions", top_titles)


def recommend_mean_centred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the profile's scores, mean-centring ratings to correct for each neighbour's bias."""
    inputs = Inputs(spark, data_dir)
    return user_based.predict_mean_centred(inputs.ratings(), inputs.profile())


def explain_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five contributing neighbours per submitted profile and suggested title."""
    inputs = Inputs(spark, data_dir)
    return user_based.explain_suggestions(inputs.ratings(), inputs.profiles())


def recommend_slope_one(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the titles with the highest Slope One predictions for each submitted profile."""
    inputs = Inputs(spark, data_dir)
    return user_based.predict_slope_one(inputs.ratings(), inputs.profiles())


def similar_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the 20 most similar titles for each title."""
    similarities = item_based.similar_titles(Inputs(spark, data_dir).shards())
    return Warehouse.scratch(spark).store("similar_titles", similarities)


def recommend_item_based(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store, for every user, 15 unseen titles similar to the ones they rated."""
    shards = Inputs(spark, data_dir).shards()
    suggestions = item_based.suggest_similar(shards, item_based.similar_titles(shards))
    return Warehouse.scratch(spark).store("user_suggestions", suggestions)


def recommend_popular(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 most completed titles each user has not rated, including cold-start users."""
    inputs = Inputs(spark, data_dir)
    user_titles = inputs.table("completed_list").selectExpr(
        "user_name", "if(score IS NULL, NULL, anime_id) AS anime_id"
    )
    event_users = inputs.table("user_scores").select("user_name").distinct()
    seen_titles = user_titles.unionByName(event_users, allowMissingColumns=True)
    return item_based.suggest_popular(
        seen_titles, rank_by_popularity(count_raters(inputs.ratings()))
    )


def recommend_random_walk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score titles by a random walk on the user-title graph, reaching beyond direct neighbours."""
    inputs = Inputs(spark, data_dir)
    return run_random_walk(inputs.ratings(), inputs.profile())


def recommend_all_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store every user's approximate nearest neighbours and the resulting suggestions."""
    suggestions = suggest_for_all_users(Inputs(spark, data_dir).ratings())
    return Warehouse.scratch(spark).store("user_suggestions", suggestions)
