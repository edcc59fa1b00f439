"""Statistics about users and their lists."""

from pyspark.sql import DataFrame

from kindred.functions.scores import (
    MAX_SCORE,
    MIN_SCORE,
    VALID_SCORE_SQL,
    population_stddev_sql,
)
from kindred.operators.relational import filter_not_null, summarise
from kindred.runtime import broadcast_if_small, checkpoint
from kindred.schemas import COMPLETED, RATING_KEY

_VALID_SCORE_EXPR = f"if({VALID_SCORE_SQL}, score, NULL) AS opinion"


def compute_rating_stats(ratings: DataFrame) -> DataFrame:
    """Compute each user's list size, mean title popularity, and score statistics versus title means."""
    scores = checkpoint(ratings.selectExpr(*RATING_KEY, _VALID_SCORE_EXPR))
    title_stats = summarise(
        scores, ["anime_id"], raters="count(*)", title_mean="avg(opinion)"
    )
    return summarise(
        scores.join(broadcast_if_small(title_stats), "anime_id"),
        ["user_name"],
        title_count="count(*)",
        mean_popularity="avg(raters)",
        scored_count="count(opinion)",
        mean_score="avg(opinion)",
        score_sd=population_stddev_sql(
            "count(opinion)", "sum(opinion)", "sum(opinion * opinion)"
        ),
        crowd_mean="avg(title_mean) FILTER (WHERE opinion IS NOT NULL)",
    )


def detect_suspicious_raters(
    events: DataFrame,
    min_scores: int = 10,
    min_saves: int = 100,
    saves_per_title: int = 3,
) -> DataFrame:
    """Return users whose scores are all identical or all extreme, or who repeatedly re-save titles."""
    user_titles = summarise(
        filter_not_null(events, *RATING_KEY),
        RATING_KEY,
        saves="count(*)",
        score=f"max_by(score, seq) FILTER (WHERE status = {COMPLETED} AND score IS NOT NULL)",
    )
    has_min_scores = f"count(opinion) >= {min_scores}"
    user_stats = summarise(
        user_titles.selectExpr("*", _VALID_SCORE_EXPR),
        ["user_name"],
        row_count="sum(saves)",
        title_count="count(*)",
        scored_count="count(opinion)",
        one_score=f"{has_min_scores} AND min(opinion) = max(opinion)",
        only_extremes=f"{has_min_scores} AND every(opinion IN ({MIN_SCORE}, {MAX_SCORE}))",
        resaves=f"sum(saves) >= greatest({min_saves}, {saves_per_title} * count(*))",
    )
    return user_stats.filter("one_score OR only_extremes OR resaves")
