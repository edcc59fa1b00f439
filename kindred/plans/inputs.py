"""Load the tables in a data directory and prepare them as operator inputs."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from kindred.operators.cleaning import clean_list, dump_events, deduplicate_by_max_score
from kindred.operators.shards import Shards
from kindred.runtime import checkpoint, ensure_min_parallelism
from kindred.schemas import DUMP_CELLS, LIST_CELLS, PROFILE_KEY
from kindred.sources.csv_files import split_lines
from kindred.sources.dataset import TABLE_SCHEMAS, read_table, stream_table, table_path
from kindred.sources.topic import MESSAGES_PER_CATCH_UP, FolderTopic
from kindred.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Inputs:
    """Reader for the tables in a data directory, bound to a Spark session."""

    spark: SparkSession
    data_dir: str

    def path(self, name: str) -> str:
        """Return the path of the table ``name``."""
        return table_path(self.data_dir, name)

    def table(self, name: str) -> DataFrame:
        """Read the table ``name`` without any cleaning."""
        return read_table(self.spark, self.data_dir, name)

    def stream(self, name: str) -> DataFrame:
        """Read the table ``name`` as a stream."""
        return stream_table(self.spark, self.data_dir, name)

    def messages(self) -> DataFrame:
        """Subscribe to the event topic."""
        return FolderTopic(self.path("topic_messages")).subscribe(self.spark)

    def messages_to_parse(self) -> DataFrame:
        """Stream the topic's backlog in large batches, using all cores even for a small input."""
        topic = FolderTopic(
            self.path("topic_messages"), messages_per_batch=MESSAGES_PER_CATCH_UP
        )
        return ensure_min_parallelism(
            topic.subscribe(self.spark), self.table("topic_messages")
        )

    def ratings(self) -> DataFrame:
        """Return the cleaned, deduplicated base table."""
        return deduplicate_by_max_score(self.table("completed_list"))

    def stored_ratings(self) -> DataFrame:
        """Return the cleaned base table, checkpointed for queries that read it several times."""
        return checkpoint(self.ratings())

    def shards(self) -> Shards:
        """Return the cleaned base table, sharded for matrix operations."""
        return Shards.of(self.ratings())

    def profile(self) -> DataFrame:
        """Return the stored profile, cleaned and deduplicated."""
        return deduplicate_by_max_score(self.table("my_completed_list"))

    def profiles(self) -> DataFrame:
        """Read and clean the submitted profiles."""
        return clean_list(self.table("profile_scores"), "row_no", PROFILE_KEY)

    def dump_events(self) -> DataFrame:
        """Read the typed dump and convert its entries to events."""
        return dump_events(self.table("list_entries"))

    def dump_records(self) -> DataFrame:
        """Split the raw dump's CSV lines into string fields."""
        return split_lines(
            ensure_min_parallelism(self.table("dump_lines")), list(DUMP_CELLS)
        )

    def list_records(self) -> DataFrame:
        """Split the raw personal list's CSV lines into string fields."""
        return split_lines(self.table("my_list_lines"), list(LIST_CELLS))

    def warehouse(self, with_batches: bool = True) -> Warehouse:
        """Create a scratch warehouse seeded with the base, profile and optional daily batch tables."""
        warehouse = Warehouse.scratch(self.spark)
        sources = {
            warehouse.settings.base_table: "completed_list",
            warehouse.settings.profile_table: "my_completed_list",
        }
        if with_batches:
            sources[warehouse.settings.batch_table] = "user_scores"
        for table, source in sources.items():
            warehouse.adopt(table, TABLE_SCHEMAS[source], self.path(source))
        return warehouse
