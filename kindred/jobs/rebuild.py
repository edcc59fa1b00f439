"""Rebuild the base table from the landing zone or from a dump."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from kindred.functions.days import day_key_to_date
from kindred.jobs.daily import compact_days, refresh
from kindred.jobs.dumps import publish_dump
from kindred.operators.cleaning import clean_ratings
from kindred.operators.events import decode
from kindred.operators.relational import summarise
from kindred.runtime import run_concurrently
from kindred.schemas import RATING_SCHEMA, RATING_COLUMNS, RATING_KEY
from kindred.settings import Settings
from kindred.sources.files import VersionedDirectory
from kindred.sources.landing import LandingZone
from kindred.sources.topic import MESSAGES_PER_CATCH_UP, FolderTopic
from kindred.sources.warehouse import Warehouse
from kindred.streaming.landing import start_landing

# A replayed dump arrives all at once, so small landing files would not reduce latency.
REPLAY_ROLL_COUNT = 100_000


def backfill_base(warehouse: Warehouse, table: str = "rebuilt_base") -> DataFrame:
    """Store the latest completed score per user and title across all landed days, with its ``dt``.

    Each day is deduplicated and persisted independently, so a restart processes only unfinished
    days and those whose files have changed.
    """
    spark = warehouse.spark
    zone = LandingZone(spark, warehouse.settings)
    inventory = zone.inventory(zone.day_keys())

    def deduplicate_day(day_key: str) -> str:
        folder = (
            f"{warehouse.root}/{table}/days/{day_key}/{inventory[day_key].fingerprint}"
        )
        output_dir = VersionedDirectory(warehouse.files, folder)
        if existing_path := output_dir.current():
            return existing_path
        scores = clean_ratings(decode(zone.read_landed([day_key]), "line"), "position")
        return output_dir.add(scores.withColumn("day_key", lit(day_key)))

    daily_paths = run_concurrently(spark, deduplicate_day, inventory)
    daily_ratings = spark.read.schema(f"{RATING_SCHEMA}, day_key string").parquet(
        *daily_paths
    )
    latest_ratings = summarise(
        daily_ratings.withColumn("dt", day_key_to_date("day_key")),
        RATING_KEY,
        score="max_by(score, struct(dt, day_key))",
        dt="max(dt)",
    )
    return warehouse.store(table, latest_ratings.select(*RATING_COLUMNS, "dt"))


def replay_topic(settings: Settings, name: str) -> FolderTopic:
    """Return a dedicated topic under the landing root for replaying one dump."""
    batch_options = (
        settings.compression,
        settings.messages_per_send,
        MESSAGES_PER_CATCH_UP,
    )
    return FolderTopic(
        f"{settings.landing_root}/_{name}", settings.topic, *batch_options
    )


def bootstrap_from_dump(
    spark: SparkSession, settings: Settings, path: str
) -> DataFrame:
    """Publish, land, compact, load and upsert a CSV dump, and return the stored suggestions.

    Each stage reads the previous stage's persisted output, and a rerun resumes after an
    interruption. Dump order is preserved, so the last entry per user and title takes precedence.
    """
    topic = replay_topic(settings, "replay")
    if not topic.has_messages(spark):
        publish_dump(spark, path, topic, keep_order=True)
    start_landing(
        topic.subscribe(spark), settings, REPLAY_ROLL_COUNT, "replay"
    ).awaitTermination()
    day_keys = LandingZone(spark, settings).day_keys()
    compact_days(spark, settings, day_keys)
    return refresh(spark, settings, day_keys, "upsert")
