"""Clean and deduplicate raw entries and events into one score per user and title.

An *event* is ``(user_name, anime_id, score, status, seq)``, where a larger ``seq`` is later.
*Ratings* are ``(user_name, anime_id, score)`` and a *profile* is ``(anime_id, score)``, both
without nulls or duplicate keys. Scores are not range-checked here, and 0 is an ordinary score.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from kindred.operators.relational import filter_not_null, summarise
from kindred.schemas import COMPLETED, RATING_COLUMNS, RATING_KEY


def dump_events(entries: DataFrame, order_by: str = "entry_no") -> DataFrame:
    """Convert typed dump entries to events, sequenced by ``order_by``."""
    return entries.selectExpr(
        "username AS user_name",
        "anime_id",
        "bigint(my_score) AS score",
        "my_status AS status",
        f"{order_by} AS seq",
    )


def completed(events: DataFrame) -> DataFrame:
    """Return the events with a completed status."""
    return events.filter(f"status = {COMPLETED}")


def completions(events: DataFrame) -> DataFrame:
    """Return the completed events with a non-null user, title and score."""
    return filter_not_null(completed(events), *RATING_COLUMNS)


def get_latest_scores(
    df: DataFrame, keys: Sequence[str], order_by: str = "seq"
) -> DataFrame:
    """Return the latest non-null score per ``keys``. A later null does not overwrite it."""
    return summarise(
        filter_not_null(df, *keys, "score"),
        keys,
        score=f"bigint(max_by(score, {order_by}))",
    )


def clean_ratings(events: DataFrame, order_by: str = "seq") -> DataFrame:
    """Return the latest completed score per user and title, ignoring later status changes."""
    return get_latest_scores(completed(events), RATING_KEY, order_by)


def clean_list(entries: DataFrame, order_by: str, by: Sequence[str] = ()) -> DataFrame:
    """A hand-kept list ``(anime_id, my_score)`` as a profile; one for each value of ``by``."""
    return get_latest_scores(
        entries.withColumnRenamed("my_score", "score"), [*by, "anime_id"], order_by
    )


def deduplicate_by_max_score(df: DataFrame) -> DataFrame:
    """Drop rows with nulls and keep the highest score per key, since stored rows are unordered."""
    keys = [column for column in df.columns if column != "score"]
    return summarise(filter_not_null(df, *df.columns), keys, score="max(score)")


def current_entries(entries: DataFrame, /, **exprs: str) -> DataFrame:
    """Evaluate named SQL ``exprs`` on the latest dump entry per user and title, of any status."""
    valid_entries = filter_not_null(
        entries.withColumnRenamed("username", "user_name"), *RATING_KEY
    )
    aggregations = {name: f"max_by({sql}, entry_no)" for name, sql in exprs.items()}
    return summarise(valid_entries, RATING_KEY, **aggregations)
