"""Title rankings and statistics."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    btrim,
    col,
    datediff,
    desc,
    explode,
    lit,
    lower,
    transform,
)

from kindred.functions.days import parse_iso_date
from kindred.functions.scores import VALID_SCORE_SQL, population_stddev_sql
from kindred.operators.cleaning import completed, current_entries, get_latest_scores
from kindred.operators.ranking import order_descending, rank_all, top_n, top_n_per_group
from kindred.operators.relational import filter_not_null, scalar, summarise
from kindred.runtime import checkpoint
from kindred.schemas import COMPLETED, RATING_KEY

TAG_PADDING = " \t\r\n"


def count_raters(ratings: DataFrame) -> DataFrame:
    """Return ``(anime_id, raters)``, counting every rating regardless of its score."""
    return summarise(ratings, ["anime_id"], raters="count(*)")


def rank_by_popularity(titles: DataFrame) -> DataFrame:
    """Return ``(anime_id, raters, rank)`` for all ``titles``, ranked by descending rater count."""
    return rank_all(titles.select("anime_id", "raters"), [desc("raters"), "anime_id"])


def rank_by_bayesian_average(ratings: DataFrame, prior_votes: int = 50) -> DataFrame:
    """Rank titles by their mean score, after adding ``prior_votes`` at the global mean.

    The prior keeps a title with only a few high scores from topping the ranking.
    """
    histogram = summarise(
        ratings.filter(VALID_SCORE_SQL), ["anime_id", "score"], n="count(*)"
    )
    titles = summarise(
        histogram,
        ["anime_id"],
        votes="sum(n)",
        total="sum(n * score)",
        median_score="percentile(score, 0.5, n)",
        score_sd=population_stddev_sql(
            "sum(n)", "sum(n * score)", "sum(n * score * score)"
        ),
    )
    titles = checkpoint(titles)
    smoothed = titles.withColumn(
        "prior", scalar(titles, "sum(total) / sum(votes)")
    ).selectExpr(
        "*",
        "total / votes AS mean_score",
        f"(total + {prior_votes} * prior) / (votes + {prior_votes}) AS damped_score",
    )
    return rank_all(smoothed, order_descending("damped_score", "anime_id")).select(
        "anime_id",
        "rank",
        "votes",
        "mean_score",
        "median_score",
        "score_sd",
        "damped_score",
    )


def compute_completion_stats(entries: DataFrame) -> DataFrame:
    """Compute each title's completion count, completion rate and median days to complete."""
    elapsed_days = datediff(
        parse_iso_date("my_finish_date"), parse_iso_date("my_start_date")
    )
    latest_entries = current_entries(
        entries.withColumn("elapsed", elapsed_days),
        done=f"my_status <=> {COMPLETED}",
        days=f"if(my_status = {COMPLETED} AND elapsed >= 0, elapsed, NULL)",
    )
    return summarise(
        summarise(latest_entries, ["anime_id", "done", "days"], n="count(*)"),
        ["anime_id"],
        listed="sum(n)",
        completed="sum(if(done, n, 0))",
        completion_rate="sum(if(done, n, 0)) / sum(n)",
        timed="sum(if(days IS NULL, 0, n))",
        median_days="percentile(days, 0.5, n)",
    )


def find_top_tags(entries: DataFrame, limit: int = 5) -> DataFrame:
    """Return each title's top tags by user count, after trimming and lowercasing them."""
    raw_tags = current_entries(entries, tags="my_tags").selectExpr(
        "anime_id", "split(tags, ',') AS pieces"
    )
    normalised_tags = transform(
        "pieces", lambda tag: lower(btrim(tag, lit(TAG_PADDING)))
    )
    exploded = raw_tags.select(
        "anime_id", explode(array_distinct(normalised_tags)).alias("tag")
    )
    counts = summarise(
        exploded.filter("tag != ''"), ["anime_id", "tag"], user_count="count(*)"
    )
    return top_n_per_group(
        counts, ["anime_id"], [desc("user_count"), "tag"], limit
    ).select("anime_id", "tag", "rank", "user_count")


def find_next_titles(entries: DataFrame, limit: int = 5) -> DataFrame:
    """Return the titles that users most often complete immediately after each title.

    Re-saved entries are deduplicated first, so each user's window is bounded by the catalogue size.
    """
    completions = filter_not_null(entries, "username", "anime_id").filter(
        f"my_status = {COMPLETED} AND my_last_updated > 0"
    )
    transitions = summarise(
        completions, ["username", "anime_id"], done_at="min(my_last_updated)"
    ).selectExpr(
        "anime_id",
        "lead(anime_id) OVER (PARTITION BY username ORDER BY done_at, anime_id) AS next_id",
    )
    counts = summarise(
        filter_not_null(transitions, "next_id"),
        ["anime_id", "next_id"],
        moves="count(*)",
    )
    share = col("moves") / F.sum("moves").over(Window.partitionBy("anime_id"))
    top_transitions = top_n_per_group(
        counts.withColumn("move_share", share),
        ["anime_id"],
        [desc("moves"), "next_id"],
        limit,
    )
    return top_transitions.select("anime_id", "next_id", "rank", "moves", "move_share")


def find_trending_titles(
    events: DataFrame, limit: int = 100, smoothing: int = 5
) -> DataFrame:
    """Return the titles with the highest growth in completing users between the last two weeks."""
    # Collect the latest date and inline it as a literal to enable partition pruning.
    last_day = events.selectExpr("max(dt)").first()[0] or date.today()
    recent = filter_not_null(completed(events), *RATING_KEY).filter(
        f"dt > DATE '{last_day}' - 14"
    )
    weekly_counts = summarise(
        recent.selectExpr(
            *RATING_KEY, f"dt > DATE '{last_day}' - 7 AS is_new"
        ).distinct(),
        ["anime_id"],
        this_week="count_if(is_new)",
        last_week="count_if(NOT is_new)",
    )
    trending = weekly_counts.filter("this_week > last_week").selectExpr(
        "*", f"(this_week + {smoothing}) / (last_week + {smoothing}) AS growth"
    )
    return top_n(trending, [desc("growth"), "anime_id"], limit).select(
        "anime_id", "rank", "this_week", "last_week", "growth"
    )


def detect_score_bombing(
    events: DataFrame, ratings: DataFrame, min_votes: int = 3, min_shift: int = 2
) -> DataFrame:
    """Return the days when a title's mean score differs from its baseline by ``min_shift`` or more."""
    daily_scores = get_latest_scores(completed(events), ["dt", *RATING_KEY]).filter(
        VALID_SCORE_SQL
    )
    daily_totals = summarise(
        daily_scores, ["dt", "anime_id"], votes="count(*)", total="sum(score)"
    )
    baseline = summarise(
        ratings.filter(VALID_SCORE_SQL),
        ["anime_id"],
        base_mean="avg(score)",
        base_votes="CAST(count(*) AS decimal(16))",
        base_total="CAST(sum(score) AS decimal(16))",
    )
    # Compare the means by cross-multiplying to avoid floating-point error at the threshold.
    is_outlier = f"abs(total * base_votes - base_total * votes) >= {min_shift} * votes * base_votes"
    return (
        daily_totals.filter(f"votes >= {min_votes}")
        .join(baseline, "anime_id")
        .filter(is_outlier)
        .selectExpr("dt", "anime_id", "votes", "total / votes AS day_mean", "base_mean")
    )
