"""Ingest a CSV dump into a daily batch and record per-stage line counts in an audit table."""

import logging
from datetime import UTC, datetime, time
from functools import reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import expr, lit

from kindred.functions.days import parse_day_key, validate_day_keys
from kindred.jobs.daily import compact_days, load_days
from kindred.jobs.dumps import QUARANTINE_TABLE, publish_with_quarantine
from kindred.jobs.rebuild import REPLAY_ROLL_COUNT, replay_topic
from kindred.operators.relational import summarise
from kindred.sources.warehouse import Warehouse
from kindred.streaming.landing import start_landing

LOG = logging.getLogger(__name__)

AUDIT_KEY = ["stage", "source", "outcome"]
DOWNSTREAM_STAGES = ("land", "compact", "load")


def ingest_dump(warehouse: Warehouse, path: str, day_key: str) -> DataFrame:
    """Publish, land, compact and load a dump as one day's events, and return the audit table.

    The audit table has a ``line_count`` per stage, source and outcome, and is stored as
    ``ingest_ledger_<yymmdd>``. Invalid lines are quarantined in ``rejected_lines_<yymmdd>``. Each
    day accepts one dump. Rerunning after an interruption resumes without publishing duplicates.
    """
    validate_day_keys([day_key])
    spark = warehouse.spark
    settings = warehouse.settings
    day = parse_day_key(day_key)
    day_key = f"{day:%y-%m-%d}"
    run_name = f"ingest-{day}"
    topic = replay_topic(settings, run_name)
    quarantine_table = f"{QUARANTINE_TABLE}_{day:%y%m%d}"
    if not topic.has_messages(spark):
        publish_with_quarantine(warehouse, path, topic, quarantine_table)
    arrival_time = lit(datetime.combine(day, time(), UTC))
    messages = topic.subscribe(spark).withColumn("arrived_at", arrival_time)
    start_landing(messages, settings, REPLAY_ROLL_COUNT, run_name).awaitTermination()
    # Count the landing and compaction output as the next stage reads it.
    landed_counts = compact_days(spark, settings, [day_key])
    observation = Observation()

    counts = [warehouse.read(f"{quarantine_table}_tally").selectExpr("'publish'", "*")]
    if load_days(warehouse, [day_key], observation):
        counts += _count_stored(
            warehouse, day_key, landed_counts[day_key], observation.get["lines"]
        )
    audit_df = reduce(DataFrame.union, counts).toDF(*AUDIT_KEY, "line_count")
    audit_df = warehouse.store(f"ingest_ledger_{day:%y%m%d}", audit_df)
    log_count_mismatches(audit_df)
    return audit_df


def log_count_mismatches(audit_df: DataFrame) -> None:
    """Warn of each stage that holds more or fewer lines than were published."""
    accepted_df = audit_df.filter("stage != 'publish' OR outcome = 'published'")
    totals = dict(summarise(accepted_df, ["stage"], lines="sum(line_count)").collect())
    expected = totals.get("publish", 0)
    for stage in DOWNSTREAM_STAGES:
        if (actual := totals.get(stage, 0)) != expected:
            LOG.warning(
                "The %s stage holds %d lines, but %d were published",
                stage,
                actual,
                expected,
            )


def _count_stored(
    warehouse: Warehouse, day_key: str, landed_count: int, compacted_count: int
) -> list[DataFrame]:
    text_stage_counts = warehouse.spark.sql(
        "VALUES ('land', :day, 'stored', :landed), ('compact', :day, 'stored', :compacted)",
        {"day": day_key, "landed": landed_count, "compacted": compacted_count},
    )
    batch_name = warehouse.batch_name(day_key)
    # Published events have no missing fields, so a null means the value overflowed its column type.
    outcome = expr("if(score IS NULL OR status IS NULL, 'out_of_range', 'stored')")
    loaded_df = warehouse.read(batch_name).select(lit("load"), lit(batch_name), outcome)
    return [
        text_stage_counts.toDF(*AUDIT_KEY, "line_count").filter("line_count > 0"),
        summarise(loaded_df.toDF(*AUDIT_KEY), AUDIT_KEY, line_count="count(*)"),
    ]
