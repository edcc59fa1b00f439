"""Event-time activity streams: windowed title metrics, user sessions and completion times.

No watermark is set, because late events must always be counted. Each query first reduces events in
a streaming aggregation that is not skewed by hot users or titles, then updates only the results
affected by the micro-batch. Tables are partitioned by event time, so a batch reads and writes only
the days around its own events, regardless of how much history is stored.
"""

from datetime import timedelta
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.streaming import StreamingQuery

from kindred.functions.days import SECONDS_PER_DAY
from kindred.functions.scores import VALID_SCORE_SQL
from kindred.operators.events import parse_timestamped_events
from kindred.operators.relational import matching, summarise
from kindred.operators.sequences import with_previous
from kindred.runtime import checkpoint, force_shuffle_join
from kindred.schemas import COMPLETED, RATING_KEY, WATCHING
from kindred.sources.tables import KeyedTable
from kindred.sources.warehouse import Warehouse
from kindred.streaming.runner import start_foreach_batch

MICROS_PER_HOUR = 3_600_000_000

_COUNT_AGGREGATES = {
    "event_count": "count(*)",
    "completions": f"count_if(status = {COMPLETED})",
}
_SPAN_AGGREGATES = {"first_at": "min(first_at)", "last_at": "max(last_at)"}
_COUNT_COLUMNS = "event_count bigint, completions bigint"
_SPAN_COLUMNS = f"first_at timestamp, last_at timestamp, {_COUNT_COLUMNS}"


def title_windows(warehouse: Warehouse) -> KeyedTable:
    """Open the table of activity counts and mean score per title and sliding window."""
    schema = (
        f"window_start timestamp, anime_id bigint, {_COUNT_COLUMNS}, mean_score double"
    )
    key = ["window_start", "anime_id"]
    return warehouse.keyed(
        "title_windows", schema, key, _epoch_day_expr("window_start")
    )


def start_title_windows(
    messages: DataFrame,
    warehouse: Warehouse,
    length: str = "24 hours",
    slide: str = "6 hours",
) -> StreamingQuery:
    """Maintain :func:`title_windows`. Windows start every ``slide``, aligned to midnight UTC."""
    windows = summarise(
        parse_timestamped_events(messages),
        [F.window("event_time", length, slide), "anime_id"],
        **_COUNT_AGGREGATES,
        mean_score=f"avg(if(status = {COMPLETED} AND {VALID_SCORE_SQL}, score, NULL))",
    )
    table = title_windows(warehouse)
    metrics = windows.withColumn("window_start", col("window.start"))
    return start_foreach_batch(
        metrics, warehouse, "title_windows", lambda batch_df, _: table.upsert(batch_df)
    )


def user_sessions(warehouse: Warehouse) -> KeyedTable:
    """Open the table of each user's list-editing sessions, including those still active."""
    schema = f"user_name string, {_SPAN_COLUMNS}, title_count bigint"
    return warehouse.keyed(
        "user_sessions", schema, ["user_name", "last_at"], _epoch_day_expr("last_at")
    )


def start_user_sessions(
    messages: DataFrame, warehouse: Warehouse, gap: str = "30 minutes"
) -> StreamingQuery:
    """Maintain :func:`user_sessions`. Inactivity longer than ``gap`` starts a new session.

    Events are pre-aggregated into tumbling windows (slots) of length ``gap``, so a slot never spans
    two sessions.
    """
    slot_counts = summarise(
        parse_timestamped_events(messages),
        [F.window("event_time", gap), *RATING_KEY],
        first_at="min(event_time)",
        last_at="max(event_time)",
        **_COUNT_AGGREGATES,
    )
    schema = f"user_name string, anime_id bigint, slot timestamp, {_SPAN_COLUMNS}"
    slots = warehouse.keyed(
        "activity_slots", schema, [*RATING_KEY, "slot"], _epoch_day_expr("slot")
    )
    sessions = user_sessions(warehouse)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        slots.upsert(batch_df.withColumn("slot", col("window.start")))
        _update_sessions(sessions, slots, batch_df, gap)

    return start_foreach_batch(slot_counts, warehouse, "user_sessions", process_batch)


def completion_times(warehouse: Warehouse) -> KeyedTable:
    """Open the table of watch starts matched to a completion within the time limit."""
    schema = "user_name string, anime_id bigint, started_at timestamp, completed_at timestamp"
    key = [*RATING_KEY, "started_at"]
    return warehouse.keyed(
        "completion_times", schema, key, _epoch_day_expr("started_at")
    )


def start_completion_times(
    messages: DataFrame,
    warehouse: Warehouse,
    max_duration: timedelta = timedelta(hours=48),
) -> StreamingQuery:
    """Match each start to the next completion for its user and title within ``max_duration``.

    A stream-stream join would pair every start of a hot key with every completion, so each start
    looks up only its next completion instead.
    """
    event_flags = summarise(
        parse_timestamped_events(messages).filter(
            f"status IN ({WATCHING}, {COMPLETED})"
        ),
        [*RATING_KEY, "event_time"],
        starts=f"any(status = {WATCHING})",
        completes=f"any(status = {COMPLETED})",
    )
    schema = "user_name string, anime_id bigint, event_time timestamp, starts boolean, completes boolean"
    key = [*RATING_KEY, "event_time"]
    events = warehouse.keyed(
        "watch_moments", schema, key, _epoch_day_expr("event_time")
    )
    completions = completion_times(warehouse)
    offsets = range(ceil(max_duration / timedelta(days=1)) + 1)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        events.upsert(batch_df)
        start_days = {
            day - offset for day in events.partitions_of(batch_df) for offset in offsets
        }
        candidates = events.read_partitions(
            {day + offset for day in start_days for offset in offsets}
        )
        matched = _match_starts_to_completions(
            matching(candidates, batch_df, RATING_KEY), max_duration
        )
        completions.upsert(
            checkpoint(
                matched.filter(expr(_epoch_day_expr("started_at")).isin(*start_days))
            )
        )

    return start_foreach_batch(
        event_flags, warehouse, "completion_times", process_batch
    )


def _epoch_day_expr(timestamp_expr: str) -> str:
    return f"floor(unix_seconds({timestamp_expr}) / {SECONDS_PER_DAY})"


def _update_sessions(
    sessions: KeyedTable, slots: KeyedTable, updated_slots: DataFrame, gap: str
) -> None:
    """Recompute the sessions within ``gap`` of the time range of each user's updated slots."""

    def get_days_to_scan(spans: DataFrame, table: KeyedTable) -> set[int]:
        [earliest_day] = spans.selectExpr(
            _epoch_day_expr(f"min(first_at) - INTERVAL {gap}")
        ).first()
        return {day for day in table.partitions() if day >= earliest_day}

    def flag_within_gap(df: DataFrame, spans: DataFrame) -> DataFrame:
        spans = force_shuffle_join(spans.toDF("user_name", "since", "until"))
        condition = (
            f"last_at >= since - INTERVAL {gap} AND first_at <= until + INTERVAL {gap}"
        )
        return df.join(spans, "user_name", "left").selectExpr(
            "*", f"({condition}) IS TRUE AS near"
        )

    if updated_slots.isEmpty():
        return
    updated_spans = summarise(updated_slots, ["user_name"], **_SPAN_AGGREGATES)
    days = get_days_to_scan(updated_slots, sessions)
    existing = flag_within_gap(sessions.read_partitions(days), updated_spans)
    stale_spans = existing.filter("near").select(updated_spans.columns)
    spans = checkpoint(
        summarise(updated_spans.union(stale_spans), ["user_name"], **_SPAN_AGGREGATES)
    )
    affected_slots = flag_within_gap(
        slots.read_partitions(get_days_to_scan(spans, slots)), spans
    ).filter("near")
    rebuilt = _sessionize_slots(affected_slots, gap).drop("session")
    sessions.rewrite(
        days, rebuilt.union(existing.filter("NOT near").select(rebuilt.columns))
    )


def _sessionize_slots(slots: DataFrame, gap: str) -> DataFrame:
    slot_key = ["user_name", "slot"]
    window = "OVER (PARTITION BY user_name ORDER BY slot)"
    session_ids = (
        summarise(slots, slot_key, **_SPAN_AGGREGATES)
        .selectExpr(
            *slot_key,
            f"first_at > lag(last_at) {window} + INTERVAL {gap} AS after_pause",
        )
        .selectExpr(*slot_key, f"count_if(after_pause) {window} AS session")
    )
    return summarise(
        slots.join(force_shuffle_join(session_ids), slot_key),
        ["user_name", "session"],
        **_SPAN_AGGREGATES,
        event_count="sum(event_count)",
        completions="sum(completions)",
        title_count="count(DISTINCT anime_id)",
    )


def _match_starts_to_completions(
    events: DataFrame, max_duration: timedelta
) -> DataFrame:
    with_sort_key = events.selectExpr(
        "*",
        "-unix_micros(event_time) AS age",
        "if(completes, event_time, NULL) AS completion",
    )
    return (
        with_previous(with_sort_key, RATING_KEY, "age", "completion", MICROS_PER_HOUR)
        .filter(
            col("starts") & (col("previous") - col("event_time") <= lit(max_duration))
        )
        .selectExpr(*RATING_KEY, "event_time AS started_at", "previous AS completed_at")
    )
