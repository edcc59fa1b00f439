"""Holdout splits that prevent test scores from leaking into the training data."""

from pyspark.sql import DataFrame

from kindred.functions.scores import VALID_SCORE_SQL
from kindred.operators.cleaning import clean_ratings
from kindred.operators.relational import filter_not_null, summarise
from kindred.runtime import force_shuffle_join
from kindred.schemas import RATING_KEY


def build_temporal_holdout(ratings: DataFrame, events: DataFrame) -> DataFrame:
    """Return the ``actual`` scores in daily ``events`` for user-title pairs not in ``ratings``."""
    latest_ratings = clean_ratings(events, "struct(dt, seq)").filter(VALID_SCORE_SQL)
    holdout_df = latest_ratings.join(
        force_shuffle_join(ratings), RATING_KEY, "left_anti"
    )
    return holdout_df.withColumnRenamed("score", "actual")


def train_test_split_by_user(
    entries: DataFrame, num_parts: int = 5
) -> tuple[DataFrame, DataFrame]:
    """Return train and test sets, holding out each user's last ``1 / num_parts`` as ``actual``."""
    scores = summarise(
        filter_not_null(entries, "anime_id", "my_score"),
        ["profile_id", "anime_id"],
        score="bigint(max_by(my_score, row_no))",
        row_no="max(row_no)",
    )
    flagged_df = scores.filter(VALID_SCORE_SQL).selectExpr(
        "*",
        f"""row_number() OVER (PARTITION BY profile_id ORDER BY row_no DESC)
            <= count(*) OVER (PARTITION BY profile_id) DIV {num_parts} AS withheld""",
    )
    train_df = flagged_df.filter("NOT withheld").select(
        "profile_id", "anime_id", "score"
    )
    return train_df, flagged_df.filter("withheld").selectExpr(
        "profile_id", "anime_id", "score AS actual"
    )
