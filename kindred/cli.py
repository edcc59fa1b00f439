"""Run rating pipelines and recommenders. Spark configuration comes from spark-submit."""

import logging
from argparse import (
    ArgumentParser,
    ArgumentTypeError,
    Namespace,
    RawDescriptionHelpFormatter,
)
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from kindred.functions.days import parse_day_key
from kindred.functions.similarity import MEASURES
from kindred.jobs import (
    daily,
    dumps,
    exports,
    ingest,
    migration,
    models,
    purge,
    rebuild,
    suggest,
)
from kindred.operators.cleaning import deduplicate_by_max_score
from kindred.operators.merging import MERGE_MODES
from kindred.operators.neighbours import NEIGHBOUR_COUNT
from kindred.plans.catalogue import get_named_queries
from kindred.runtime import build_session
from kindred.schemas import (
    DEFAULT_COMPRESSION,
    DEFAULT_MESSAGES_PER_SEND,
    DEFAULT_TOPIC,
)
from kindred.settings import Settings
from kindred.sources.dataset import TABLE_SCHEMAS, stream_parquet
from kindred.sources.landing import LandingZone
from kindred.sources.topic import open_topic
from kindred.sources.warehouse import Warehouse
from kindred.streaming import activity, intake, ratings
from kindred.streaming.landing import ROLL_COUNT, start_landing

Command = Callable[[SparkSession, Namespace], None]

TOPIC_STREAMS = {
    "archive": intake.start_archive,
    "drop-resends": intake.start_dropping_resends,
    "decode": intake.start_decoding,
    "merge": ratings.start_merging,
    "suggestions": ratings.start_suggesting,
    "title-windows": activity.start_title_windows,
    "sessions": activity.start_user_sessions,
    "completion-times": activity.start_completion_times,
}
EVENT_STREAMS = {
    "similarities": ratings.start_similarities,
    "score-changes": ratings.start_score_changes,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Validate the arguments before starting Spark, then run the command."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    options.run(build_session(f"kindred {options.command}"), options)


def build_parser() -> ArgumentParser:
    """Build the argument parser with one subcommand per job."""
    parser = ArgumentParser(prog="kindred", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (handler, *flags) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for flag in flags:
            subparser.add_argument(flag, **FLAGS[flag])

    query_parser = subparsers.choices["query"]
    query_parser.formatter_class = RawDescriptionHelpFormatter
    query_parser.epilog = "\n".join(
        f"{name}\n    {fn.__doc__}" for name, fn in get_named_queries().items()
    )
    return parser


def _run_suggest(spark: SparkSession, options: Namespace) -> None:
    """Print the top 15 suggestions for a user's CSV list, using ratings from a CSV dump."""
    paths = options.scores_path, options.my_list_path
    suggestions_df = suggest.suggest_from_csv(
        spark, *paths, options.neighbours, MEASURES[options.measure]
    )
    suggest.print_suggestions(suggestions_df)


def _run_suggest_sql(spark: SparkSession, options: Namespace) -> None:
    """Score all titles using SQL views, and print the top 25 or the result of --sql."""
    paths = options.scores_path, options.my_list_path
    suggestions_df = suggest.suggest_with_sql(spark, *paths, options.neighbours)
    if options.sql:
        spark.sql(options.sql).show(suggest.PREVIEW_ROWS, truncate=False)
    else:
        suggest.print_suggestions(suggestions_df)


def _run_publish(spark: SparkSession, options: Namespace) -> None:
    """Replay a CSV dump as JSON messages."""
    batching = {
        "compression": options.compression,
        "messages_per_send": options.messages_per_send,
    }
    topic = open_topic(options.destination, options.topic, **batching)
    if options.quarantine:
        warehouse = Warehouse(spark, options.quarantine)
        dumps.publish_with_quarantine(warehouse, options.data_path, topic)
    else:
        dumps.publish_dump(spark, options.data_path, topic)


def _run_ingest(spark: SparkSession, options: Namespace) -> None:
    """Ingest a CSV dump into a daily batch, and show line counts by stage and outcome."""
    audit_df = ingest.ingest_dump(
        Warehouse(spark, options.config), options.data_path, options.day
    )
    audit_df.groupBy("stage", "outcome").sum("line_count").show(truncate=False)


def _run_migrate(spark: SparkSession, options: Namespace) -> None:
    """Migrate the database's text tables, merge their daily batches and write new suggestions."""
    migration.migrate(Warehouse(spark, options.config))


def _run_purge(spark: SparkSession, options: Namespace) -> None:
    """Delete accounts from the base table, daily batches and landing files."""
    accounts_df = spark.read.text(options.accounts_path).toDF("user_name")
    stores = Warehouse(spark, options.config), LandingZone(spark, options.config)
    report_df = purge.purge_accounts(accounts_df, *stores)
    report_df.groupBy("store").sum("removed_rows", "kept_rows").show(truncate=False)


def _run_train(spark: SparkSession, options: Namespace) -> None:
    """Train candidate preference models on the base table, and save the best as --model."""
    warehouse = Warehouse(spark, options.config)
    ratings_df = deduplicate_by_max_score(warehouse.base().read())
    models.train_best_taste(warehouse, ratings_df, options.model).show(truncate=False)


def _run_convert(spark: SparkSession, options: Namespace) -> None:
    """Convert a CSV dump to a typed table."""
    dumps.convert_dump(Warehouse(spark, options.config), options.data_path)


def _run_quarantine(spark: SparkSession, options: Namespace) -> None:
    """Write a CSV dump's invalid lines to the quarantine table."""
    dumps.quarantine_dump(Warehouse(spark, options.config), options.data_path)


def _run_land(spark: SparkSession, options: Namespace) -> None:
    """Stream the topic to the landing zone as text files partitioned by day."""
    messages_df = open_topic(options.source, options.config.topic).subscribe(spark)
    start_landing(messages_df, options.config, options.roll_count).awaitTermination()


def _run_days(spark: SparkSession, options: Namespace) -> None:
    """Show the latest landing partitions and whether each is ready to load."""
    days_df = daily.inspect_days(spark, options.config)
    days_df.orderBy(days_df.dt.desc_nulls_first()).show(
        suggest.PREVIEW_ROWS, truncate=False
    )


def _run_compact(spark: SparkSession, options: Namespace) -> None:
    """Compact the small landing files for the given days."""
    daily.compact_days(spark, options.config, options.date)


def _run_load(spark: SparkSession, options: Namespace) -> None:
    """Parse compacted daily partitions and load them into the batch table."""
    daily.load_days(Warehouse(spark, options.config), options.date)


def _run_merge(spark: SparkSession, options: Namespace) -> None:
    """Merge loaded daily batches into the base table."""
    days = [parse_day_key(day_key) for day_key in options.date]
    daily.merge_days(Warehouse(spark, options.config), days, options.mode)


def _run_recommend(spark: SparkSession, options: Namespace) -> None:
    """Rebuild the suggestion table from the base and profile tables."""
    suggestions_df = daily.store_suggestions(
        Warehouse(spark, options.config), options.neighbours
    )
    suggest.print_suggestions(suggestions_df)


def _run_refresh(spark: SparkSession, options: Namespace) -> None:
    """Run the daily pipeline: load, merge and recommend."""
    suggest.print_suggestions(
        daily.refresh(spark, options.config, options.date, options.mode)
    )


def _run_import_profile(spark: SparkSession, options: Namespace) -> None:
    """Overwrite the profile table from XML exports."""
    exports.import_profiles(
        Warehouse(spark, options.config), options.export_path, options.table
    )


def _run_sync_exports(spark: SparkSession, options: Namespace) -> None:
    """Replace users' lists in the base table with their XML exports."""
    exports.sync_exports(Warehouse(spark, options.config), options.export_path)


def _run_backfill(spark: SparkSession, options: Namespace) -> None:
    """Rebuild a ratings table using only the landing zone."""
    rebuild.backfill_base(Warehouse(spark, options.config))


def _run_fill(spark: SparkSession, options: Namespace) -> None:
    """Bootstrap an empty warehouse by running the full pipeline on a CSV dump."""
    suggest.print_suggestions(
        rebuild.bootstrap_from_dump(spark, options.config, options.data_path)
    )


def _run_stream(spark: SparkSession, options: Namespace) -> None:
    """Stream updates to a warehouse table from the topic or a Parquet directory of events."""
    if options.job in TOPIC_STREAMS:
        stream_df = open_topic(options.source, options.config.topic).subscribe(spark)
    else:
        stream_df = stream_parquet(spark, options.source, TABLE_SCHEMAS["user_scores"])
    start_query = (TOPIC_STREAMS | EVENT_STREAMS)[options.job]
    start_query(stream_df, Warehouse(spark, options.config)).awaitTermination()


def _run_query(spark: SparkSession, options: Namespace) -> None:
    """Run a named query over a directory of Parquet tables."""
    result_df = get_named_queries()[options.name](spark, options.data_dir)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(suggest.PREVIEW_ROWS, truncate=False)


def _day_key_arg(text: str) -> str:
    if parse_day_key(text) is None:
        raise ArgumentTypeError(f"{text!r} is not a real day written as yy-mm-dd")
    return text


def _positive_int_arg(text: str) -> int:
    if not text.isdecimal() or int(text) == 0:
        raise ArgumentTypeError(f"{text!r} is not a positive whole number")
    return int(text)


def _settings_arg(path: str) -> Settings:
    try:
        return Settings.from_file(path)
    except (OSError, TypeError, ValueError) as error:
        raise ArgumentTypeError(str(error)) from error


FLAGS = {
    "--config": {
        "required": True,
        "type": _settings_arg,
        "help": "TOML file of folders and tables",
    },
    "--scores-path": {
        "required": True,
        "help": "CSV file or folder with everyone's lists",
    },
    "--my-list-path": {"required": True, "help": "CSV file with one person's list"},
    "--data-path": {
        "required": True,
        "help": "CSV file or folder with everyone's lists",
    },
    "--export-path": {
        "required": True,
        "help": "XML file or folder, or a table of uploads",
    },
    "--data-dir": {
        "required": True,
        "help": "folder with one <table>.parquet per table",
    },
    "--destination": {"required": True, "help": "kafka://host:port, or a folder"},
    "--source": {"required": True, "help": "kafka://host:port, or a folder"},
    "--date": {
        "required": True,
        "nargs": "+",
        "type": _day_key_arg,
        "help": "days as yy-mm-dd",
    },
    "--day": {
        "required": True,
        "type": _day_key_arg,
        "help": "the day of arrival, as yy-mm-dd",
    },
    "--accounts-path": {
        "required": True,
        "help": "text file with one user name per line",
    },
    "--quarantine": {
        "type": _settings_arg,
        "help": "TOML file of a warehouse for the bad lines",
    },
    "--compression": {
        "default": DEFAULT_COMPRESSION,
        "help": "codec of the sent batches",
    },
    "--messages-per-send": {
        "type": _positive_int_arg,
        "default": DEFAULT_MESSAGES_PER_SEND,
    },
    "--model": {"default": models.TASTE_MODEL, "help": "name of the stored model"},
    "--neighbours": {
        "type": _positive_int_arg,
        "default": NEIGHBOUR_COUNT,
        "help": "nearest users to use",
    },
    "--measure": {
        "choices": MEASURES,
        "default": "overlap",
        "help": "similarity formula",
    },
    "--mode": {
        "choices": MERGE_MODES,
        "default": "update",
        "help": "what a merge may do",
    },
    "--roll-count": {
        "type": _positive_int_arg,
        "default": ROLL_COUNT,
        "help": "most lines in one file",
    },
    "--topic": {"default": DEFAULT_TOPIC, "help": "name of the topic"},
    "--table": {"help": "table to replace, if not the configured one"},
    "--sql": {
        "help": "statement over ratings, profile, neighbours, weights and suggestions"
    },
    "--output": {
        "help": "new folder for the whole result, which is otherwise previewed"
    },
    "job": {"choices": TOPIC_STREAMS | EVENT_STREAMS},
    "name": {
        "choices": get_named_queries(),
        "metavar": "NAME",
        "help": "one of the queries below",
    },
}

COMMANDS: dict[str, tuple[Command, *tuple[str, ...]]] = {
    "suggest": (
        _run_suggest,
        "--scores-path",
        "--my-list-path",
        "--neighbours",
        "--measure",
    ),
    "suggest-sql": (
        _run_suggest_sql,
        "--scores-path",
        "--my-list-path",
        "--neighbours",
        "--sql",
    ),
    "publish": (
        _run_publish,
        "--data-path",
        "--destination",
        "--topic",
        "--quarantine",
        "--compression",
        "--messages-per-send",
    ),
    "ingest": (_run_ingest, "--config", "--data-path", "--day"),
    "migrate": (_run_migrate, "--config"),
    "purge": (_run_purge, "--config", "--accounts-path"),
    "train": (_run_train, "--config", "--model"),
    "convert": (_run_convert, "--config", "--data-path"),
    "quarantine": (_run_quarantine, "--config", "--data-path"),
    "land": (_run_land, "--config", "--source", "--roll-count"),
    "days": (_run_days, "--config"),
    "compact": (_run_compact, "--config", "--date"),
    "load": (_run_load, "--config", "--date"),
    "merge": (_run_merge, "--config", "--date", "--mode"),
    "recommend": (_run_recommend, "--config", "--neighbours"),
    "refresh": (_run_refresh, "--config", "--date", "--mode"),
    "import-profile": (_run_import_profile, "--config", "--export-path", "--table"),
    "sync-exports": (_run_sync_exports, "--config", "--export-path"),
    "backfill": (_run_backfill, "--config"),
    "fill": (_run_fill, "--config", "--data-path"),
    "stream": (_run_stream, "job", "--config", "--source"),
    "query": (_run_query, "name", "--data-dir", "--output"),
}
