"""Analytical queries on titles and users."""

from pyspark.sql import DataFrame, SparkSession

from kindred.functions.scores import VALID_SCORE_SQL
from kindred.operators import baskets, copied_lists, title_stats, user_stats
from kindred.operators.propagation import fit_biases
from kindred.plans.inputs import Inputs


def title_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all titles by Bayesian average, which damps the mean of titles with few votes."""
    return title_stats.rank_by_bayesian_average(Inputs(spark, data_dir).ratings())


def title_completion_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each title's completion rate and median time to complete."""
    return title_stats.compute_completion_stats(
        Inputs(spark, data_dir).table("list_entries")
    )


def title_top_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each title's top five tags by distinct user count."""
    return title_stats.find_top_tags(Inputs(spark, data_dir).table("list_entries"))


def next_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five titles most often completed immediately after each title."""
    return title_stats.find_next_titles(Inputs(spark, data_dir).table("list_entries"))


def trending_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 titles by week-over-week growth in completions."""
    return title_stats.find_trending_titles(
        Inputs(spark, data_dir).table("user_scores")
    )


def score_bombing_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect days when a title's unmerged scores deviate sharply from its baseline mean."""
    inputs = Inputs(spark, data_dir)
    return title_stats.detect_score_bombing(
        inputs.table("user_scores"), inputs.ratings()
    )


def co_completion_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine association rules between pairs of titles completed by the same users."""
    return baskets.mine_association_rules(Inputs(spark, data_dir).shards())


def frequent_title_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine frequent itemsets of two to four completed titles."""
    return baskets.mine_frequent_itemsets(Inputs(spark, data_dir).ratings())


def title_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group titles with high audience overlap, such as a series and its sequels."""
    return baskets.find_title_families(Inputs(spark, data_dir).shards())


def user_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's list size, score statistics and mean title popularity."""
    return user_stats.compute_rating_stats(Inputs(spark, data_dir).ratings())


def suspicious_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag accounts whose scoring patterns or repeated saves would distort neighbourhoods."""
    return user_stats.detect_suspicious_raters(Inputs(spark, data_dir).dump_events())


def copied_list_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rings of accounts with near-duplicate lists, which would be overcounted as neighbours."""
    return copied_lists.find_duplicate_list_rings(
        Inputs(spark, data_dir).stored_ratings()
    )


def user_title_biases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit user and title biases to separate rater leniency from title quality."""
    return fit_biases(
        Inputs(spark, data_dir).ratings().filter(VALID_SCORE_SQL)
    ).report()
