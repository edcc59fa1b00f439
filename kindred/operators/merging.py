"""Merge daily event batches ``(dt, seq, user_name, anime_id, score, status)`` into a base table.

Any number of days is merged in one pass, with the same result as merging them one at a time,
oldest first. ``batch`` lists the columns that identify and order the batches; it can be empty for
a single batch.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from kindred.operators.cleaning import completed, get_latest_scores
from kindred.operators.relational import filter_not_null, summarise
from kindred.runtime import broadcast_if_small
from kindred.schemas import COMPLETED, RATING_COLUMNS, RATING_KEY

BY_DAY = ("dt",)

# A key has at most one row per day, so window partitions stay small even for hot keys.
_DAY_ORDER_WINDOW = "OVER (PARTITION BY user_name, anime_id ORDER BY dt NULLS FIRST)"


def build_change_set(events: DataFrame, batch: Sequence[str] = BY_DAY) -> DataFrame:
    """Return the score of the latest completed event per batch, user and title, even if null."""
    return summarise(
        completed(events),
        [*batch, *RATING_KEY],
        score="bigint(max_by(score, seq))",
        event_count="count(*)",
    )


def newest_scores(events: DataFrame, batch: Sequence[str] = BY_DAY) -> DataFrame:
    """Return the latest non-null score per user and title across the batches' change sets."""
    order_expr = batch[0] if len(batch) == 1 else f"struct({', '.join(batch)})"
    return get_latest_scores(build_change_set(events, batch), RATING_KEY, order_expr)


def update_scores(
    base: DataFrame, events: DataFrame, batch: Sequence[str] = BY_DAY
) -> DataFrame:
    """Update the scores of existing base rows. No rows are inserted or deleted."""
    changes = newest_scores(events, batch).withColumnRenamed("score", "new_score")
    return base.join(broadcast_if_small(changes), RATING_KEY, "left").selectExpr(
        *RATING_KEY, "coalesce(new_score, score) AS score"
    )


def upsert_scores(
    base: DataFrame, events: DataFrame, batch: Sequence[str] = BY_DAY
) -> DataFrame:
    """Update existing keys and insert new ones, dropping nulls and duplicates from the base."""
    return _apply_changes(base, newest_scores(events, batch))


def apply_with_retractions(
    base: DataFrame, events: DataFrame, batch: Sequence[str] = BY_DAY
) -> DataFrame:
    """Apply each key's latest valid event: upsert the score if completed, otherwise delete it."""
    valid_events = filter_not_null(events, *RATING_KEY, "status").filter(
        f"status != {COMPLETED} OR score IS NOT NULL"
    )
    score_expr = f"if(status = {COMPLETED}, bigint(score), NULL)"
    latest_score_expr = f"max_by({score_expr}, struct({', '.join([*batch, 'seq'])}))"
    return _apply_changes(
        base, summarise(valid_events, RATING_KEY, score=latest_score_expr)
    )


MERGE_MODES = {
    "update": update_scores,
    "upsert": upsert_scores,
    "retract": apply_with_retractions,
}


def score_history(base: DataFrame, events: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each rating, valid over ``[valid_from, valid_to)``.

    ``valid_from`` is null for a base score, and ``valid_to`` is null for the current score.
    """
    return (
        _build_score_timeline(base, events)
        .filter("score IS DISTINCT FROM previous_score")
        .selectExpr(
            *RATING_KEY,
            f"row_number() {_DAY_ORDER_WINDOW} AS version_no",
            "score",
            "dt AS valid_from",
            f"lead(dt) {_DAY_ORDER_WINDOW} AS valid_to",
        )
    )


def audit_updates(base: DataFrame, events: DataFrame) -> DataFrame:
    """Count the keys :func:`update_scores` changes, leaves unchanged and silently drops per day."""
    key_counts = summarise(
        filter_not_null(_build_score_timeline(base, events), "dt"),
        ["dt"],
        changed_keys="count_if(in_base AND score != previous_score)",
        unchanged_keys="count_if(in_base AND score = previous_score)",
        dropped_keys="count_if(NOT in_base)",
    )
    return (
        summarise(events, ["dt"], batch_rows="count(*)")
        .join(key_counts, "dt", "left")
        .fillna(0)
    )


def _apply_changes(base: DataFrame, changes: DataFrame) -> DataFrame:
    """Clean the base and apply one change per key in a single shuffle. A null score is a delete."""
    valid_base = filter_not_null(base, *RATING_COLUMNS).selectExpr(
        *RATING_COLUMNS, "false AS is_change"
    )
    merged = summarise(
        valid_base.union(changes.selectExpr(*RATING_COLUMNS, "true")),
        RATING_KEY,
        score="if(any(is_change), max(score) FILTER (WHERE is_change), max(score))",
    )
    return filter_not_null(merged, "score")


def _build_score_timeline(base: DataFrame, events: DataFrame) -> DataFrame:
    """Return each key's maximum base score and daily scores, each with its ``previous_score``."""
    base_scores = summarise(
        filter_not_null(base, *RATING_COLUMNS), RATING_KEY, score="max(score)"
    )
    daily_scores = filter_not_null(build_change_set(events), *RATING_COLUMNS).select(
        *RATING_COLUMNS, "dt"
    )
    return base_scores.unionByName(daily_scores, allowMissingColumns=True).selectExpr(
        "*",
        f"lag(score) {_DAY_ORDER_WINDOW} AS previous_score",
        f"first(dt) {_DAY_ORDER_WINDOW} IS NULL AS in_base",
    )
