"""Data quality and reconciliation reports for warehouse ingestion."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, lit, translate

from kindred.functions.days import day_key_to_date, utc_date
from kindred.functions.scores import MAX_SCORE
from kindred.operators.events import decode
from kindred.operators.relational import summarise
from kindred.schemas import COMPLETED, DEFAULT_BATCH_TABLE, DEFAULT_TOPIC, RATING_KEY

# Suffix of files that a collector is still writing to.
OPEN_FILE_SUFFIX = ".tmp"


def check_day_readiness(
    folders: DataFrame,
    lines: DataFrame,
    file_prefix: str = DEFAULT_TOPIC,
    batch_table: str = DEFAULT_BATCH_TABLE,
) -> DataFrame:
    """Report whether each landing folder is ready for the daily load, and its backlog size.

    ``folders`` is ``(day_key, has_marker)`` and ``lines`` has one ``(day_key, file_name)`` row per
    landed line. The ``verdict`` column is ``bad_day``, ``not_compacted`` or ``ready``.
    """
    files = summarise(lines, ["day_key", "file_name"], lines="count(*)")
    backlog = summarise(
        files.withColumn("is_input", col("file_name").startswith(file_prefix)),
        ["day_key"],
        file_count="count_if(is_input)",
        line_count="sum(if(is_input, lines, 0))",
    )
    batch_name = concat(lit(f"{batch_table}_"), translate("day_key", "-", ""))
    days = folders.join(backlog, "day_key", "full")
    return days.withColumns(
        {"dt": day_key_to_date("day_key"), "name": batch_name}
    ).selectExpr(
        "day_key",
        "dt",
        "if(dt IS NULL, NULL, name) AS batch_name",
        """CASE WHEN dt IS NULL THEN 'bad_day'
                WHEN has_marker THEN 'ready'
                ELSE 'not_compacted'
           END AS verdict""",
        "coalesce(file_count, 0) AS file_count",
        "coalesce(line_count, 0) AS line_count",
    )


def build_landing_report(
    lines: DataFrame, file_prefix: str = DEFAULT_TOPIC
) -> DataFrame:
    """Count open files, duplicate lines, malformed lines and invalid scores per landing folder."""
    lines = lines.filter(col("file_name").startswith(file_prefix))
    file_stats = summarise(
        lines.select("day_key", "file_name").distinct(),
        ["day_key"],
        file_count="count(*)",
        open_files=f"count_if(endswith(file_name, '{OPEN_FILE_SUFFIX}'))",
    )
    has_invalid_score = f"readable AND (score BETWEEN 0 AND {MAX_SCORE}) IS NOT TRUE"
    line_stats = summarise(
        decode(summarise(lines, ["day_key", "line"], copies="count(*)"), "line"),
        ["day_key"],
        line_count="sum(copies)",
        repeated_lines="sum(copies - 1)",
        unreadable_lines="sum(if(readable, 0, copies))",
        completed_lines=f"sum(if(status = {COMPLETED}, copies, 0))",
        odd_scores=f"sum(if({has_invalid_score}, copies, 0))",
    )
    return file_stats.join(line_stats, "day_key")


def build_lateness_report(messages: DataFrame) -> DataFrame:
    """Report late arrivals and sender-to-collector clock skew per topic and arrival day.

    A message sent on an earlier day lands in a later day's batch, where the daily merge lets it
    overwrite newer scores.
    """
    date_cols = {"dt": utc_date("arrived_at"), "sent_on": utc_date("sent_at")}
    return summarise(
        messages.withColumns(date_cols),
        ["topic", "dt"],
        message_count="count(*)",
        without_clock="count_if(sent_at IS NULL)",
        clock_ahead="count_if(sent_at > arrived_at)",
        from_earlier_days="count_if(sent_on < dt)",
        longest_delay_seconds="max(unix_seconds(arrived_at) - unix_seconds(sent_at))",
    )


def build_dump_report(events: DataFrame) -> DataFrame:
    """Classify a dump's events by cleaning outcome and count rows, users and titles for each."""
    reject_reason_expr = f"""CASE WHEN user_name IS NULL THEN 'no_user'
                     WHEN anime_id IS NULL THEN 'no_title'
                     WHEN score IS NULL THEN 'no_score'
                     WHEN status IS NULL THEN 'no_status'
                     WHEN status != {COMPLETED} THEN 'not_completed'
                END AS fault"""
    key_stats = summarise(
        events.selectExpr("*", reject_reason_expr),
        [*RATING_KEY, "fault"],
        copies="count(*)",
        score="max_by(score, seq)",
    )
    kept_outcome_expr = f"""CASE WHEN score = 0 THEN 'kept_zero'
                    WHEN score NOT BETWEEN 0 AND {MAX_SCORE} THEN 'kept_out_of_range'
                    ELSE 'kept'
               END"""
    # The latest valid event for each key is kept and supersedes the earlier valid ones.
    outcomes = key_stats.selectExpr(
        *RATING_KEY,
        f"""stack(2, coalesce(fault, {kept_outcome_expr}), 1L, coalesce(fault, 'superseded'), copies - 1)
            AS (outcome, events)""",
    )
    return summarise(
        outcomes.filter("events > 0"),
        ["outcome"],
        row_count="sum(events)",
        user_count="count(DISTINCT user_name)",
        title_count="count(DISTINCT anime_id)",
    )


def reconcile(dump: DataFrame, base: DataFrame) -> DataFrame:
    """Return the keys whose scores differ between a dump and the base, or exist in only one."""
    joined = dump.withColumnRenamed("score", "dump_score").join(
        base.withColumnRenamed("score", "base_score"), RATING_KEY, "full"
    )
    return joined.filter("dump_score IS DISTINCT FROM base_score").selectExpr(
        "*",
        """CASE WHEN base_score IS NULL THEN 'only_in_dump'
                WHEN dump_score IS NULL THEN 'only_in_base'
                ELSE 'score_differs'
           END AS finding""",
    )
