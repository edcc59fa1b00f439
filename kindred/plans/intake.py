"""Queries that ingest, clean and audit the raw inputs."""

from pyspark.sql import DataFrame, SparkSession

from kindred.jobs.dumps import quarantine_rejects
from kindred.jobs.exports import import_profiles
from kindred.operators import cleaning, quality
from kindred.operators.exports import flatten_entries
from kindred.plans.inputs import Inputs
from kindred.sources.warehouse import Warehouse
from kindred.sources.xml_exports import parse_exports


def reject_bad_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine dump lines that cannot be published as events, with their rejection reasons."""
    return quarantine_rejects(
        Warehouse.scratch(spark), Inputs(spark, data_dir).dump_records()
    )


def scan_profile_xml(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all entries from well-formed XML exports, regardless of status."""
    exports = (
        Inputs(spark, data_dir).table("profile_exports").select("export_id", "xml_text")
    )
    return flatten_entries(parse_exports(exports))


def import_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the completed entries from each user's latest export as their profile."""
    path = Inputs(spark, data_dir).path("profile_exports")
    return import_profiles(Warehouse.scratch(spark), path)


def committed_day_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each landing folder's backlog and whether it is a valid, compacted day partition."""
    inputs = Inputs(spark, data_dir)
    return quality.check_day_readiness(
        inputs.table("day_folders"), inputs.table("landed_lines")
    )


def clean_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the list dump, keeping the latest completed score per user and title."""
    return cleaning.clean_ratings(Inputs(spark, data_dir).dump_events())


def clean_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate each submitted list, keeping the latest score per title."""
    return Inputs(spark, data_dir).profiles()


def landing_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count malformed, duplicate and out-of-range lines per landing folder."""
    return quality.build_landing_report(Inputs(spark, data_dir).table("landed_lines"))


def topic_lateness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages that are late, early or missing a send timestamp, per arrival day."""
    return quality.build_lateness_report(
        Inputs(spark, data_dir).table("topic_messages")
    )


def dump_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the list dump rows kept or dropped during cleaning, by reason."""
    return quality.build_dump_report(Inputs(spark, data_dir).dump_events())


def reconcile_dump_with_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ratings that differ between the list dump and the base table."""
    return quality.reconcile(
        clean_ratings(spark, data_dir), Inputs(spark, data_dir).ratings()
    )
