"""Schemas, keys, status codes and defaults shared by all jobs."""

# List status codes used by events and dumps, and the label that XML exports use instead.
WATCHING = 1
COMPLETED = 2
COMPLETED_LABEL = "Completed"

DEFAULT_TOPIC = "anime-events"
DEFAULT_BATCH_TABLE = "user_score"
DEFAULT_COMPRESSION = "gzip"
DEFAULT_MESSAGES_PER_SEND = 100_000

PROFILE_KEY = ["profile_id"]
RATING_KEY = ["user_name", "anime_id"]
RATING_COLUMNS = ["user_name", "anime_id", "score"]
EVENT_COLUMNS = ["user_name", "anime_id", "score", "status"]

# CSV column names and types of the ratings dump and of a personal list, in file order.
DUMP_CELLS = {
    "username": "string",
    "anime_id": "int",
    "my_watched_episodes": "int",
    "my_start_date": "string",
    "my_finish_date": "string",
    "my_score": "int",
    "my_status": "int",
    "my_rewatching": "int",
    "my_rewatching_ep": "int",
    "my_last_updated": "int",
    "my_tags": "string",
}
LIST_CELLS = {"anime_id": "int", "my_score": "int"}

RATING_SCHEMA = "user_name string, anime_id bigint, score bigint"
PROFILE = "anime_id bigint, score bigint"
EVENT_SCHEMA = "user_name string, anime_id bigint, score tinyint, status tinyint"
SUGGESTION_SCHEMA = "anime_id bigint, rate double"
MESSAGE_SCHEMA = (
    "message_key string, payload string, topic string, partition_no bigint, offset_no bigint, "
    "sent_at timestamp, arrived_at timestamp"
)
EXPORT_SCHEMA = (
    "export_id bigint, user_name string, exported_at timestamp, xml_text string"
)
