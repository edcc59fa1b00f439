"""Serialise dump records to JSON messages, and deserialise JSON into typed events."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from kindred.functions.numbers import parse_padded_bigint
from kindred.operators.relational import filter_not_null
from kindred.schemas import EVENT_COLUMNS

# The status is the seventh field, so a valid record has at least six unquoted commas.
EVENT_CELL_COUNT = 7
SEVEN_CELLS_PATTERN = r'\A(?:(?:"[^"]*+")*+[^,]*+,){6}'

# Storage types of the numeric event fields, and the placeholder for a JSON null user name.
NUMBER_TYPES = {"anime_id": "bigint", "score": "tinyint", "status": "tinyint"}
NULL_NAME = "None"

# Fast path: nearly every payload has this format. Splitting on quotes is far cheaper than parsing.
_SIMPLE_NUMBERS_PATTERN = "".join(
    f', ?"{field}": ?(?:0|[1-9][0-9]*+)' for field in NUMBER_TYPES
)
SIMPLE_EVENT_PATTERN = (
    rf'\A\{{"user_name": ?"[^"\\\x00-\x1f]*+"{_SIMPLE_NUMBERS_PATTERN}\}}\z'
)
SIMPLE_EVENT_FIELD_INDICES = {"user_name": 3, "anime_id": 6, "score": 8, "status": 10}

# Matches a JSON number, or a JSON string that holds an integer.
JSON_NUMBER_PATTERN = r'\A(-?[0-9]|"( |\\[tnr])*[+-]?[0-9]+( |\\[tnr])*"\z)'


def validate_records(records: DataFrame) -> DataFrame:
    """Parse the event fields of each dump record, adding a rejection ``reason`` if it is invalid.

    Status and score are not range-checked, and an empty user name is accepted.
    """
    events = records.withColumns(
        {
            "user_name": expr("coalesce(username, '')"),
            "anime_id": parse_padded_bigint("anime_id"),
            "score": parse_padded_bigint("my_score"),
            "status": parse_padded_bigint("my_status"),
            "is_short": expr(
                f"my_status IS NULL AND line NOT RLIKE r'{SEVEN_CELLS_PATTERN}'"
            ),
        }
    )
    return events.selectExpr(
        "* EXCEPT (is_short)",
        """CASE WHEN is_short THEN 'short_row'
                WHEN anime_id IS NULL THEN 'bad_anime_id'
                WHEN score IS NULL THEN 'bad_score'
                WHEN status IS NULL THEN 'bad_status'
           END AS reason""",
    )


def filter_valid_records(validated: DataFrame) -> DataFrame:
    """Return the records that passed validation."""
    return validated.filter("reason IS NULL")


def rejected(validated: DataFrame) -> DataFrame:
    """Return the records that failed validation and cannot be published."""
    return validated.filter("reason IS NOT NULL")


def to_messages(events: DataFrame) -> DataFrame:
    """Serialise each event to ``(message_key, payload)``: a random UUID and a JSON object.

    The ``partition_no`` and ``offset_no`` columns are preserved if present.
    """
    payload = f"to_json(struct({', '.join(EVENT_COLUMNS)})) AS payload"
    position_columns = [
        column for column in ("partition_no", "offset_no") if column in events.columns
    ]
    return events.selectExpr("uuid() AS message_key", payload, *position_columns)


def decode(df: DataFrame, json_column: str = "payload") -> DataFrame:
    """Parse ``json_column`` and add ``readable`` and the four event fields.

    Unless the payload is a single object with all four fields, they are all null. Decimals are
    truncated toward zero, and booleans and digit strings are cast to numbers. A value that
    overflows its column type becomes null without affecting the other fields.
    """
    fast_path = f"if({json_column} RLIKE r'{SIMPLE_EVENT_PATTERN}', split({json_column}, '\"'), NULL) AS plain"
    # The parser ignores anything after the first value. Wrapping the payload in an array makes
    # trailing text either fail to parse or displace the checksum.
    wrapped = f"concat('[', {json_column}, ',', crc32({json_column}), ']')"
    fallback = f"if(plain IS NULL, try_parse_json({wrapped}), NULL) AS json"
    conditions = [
        f"try_variant_get(json, '$[1]', 'bigint') = crc32({json_column})",
        "try_variant_get(json, '$[0].user_name') IS NOT NULL",
        *map(_is_number_sql, NUMBER_TYPES),
    ]
    fields = ", ".join(
        f"if(intact, {field}, NULL) AS {field}" for field in EVENT_COLUMNS
    )
    return (
        df.selectExpr("*", fast_path)
        .selectExpr("*", fallback)
        .selectExpr("*", _user_name_sql(), *map(_number, NUMBER_TYPES))
        .selectExpr(
            "*", f"plain IS NOT NULL OR ({' AND '.join(conditions)}) IS TRUE AS intact"
        )
        # The generator blocks predicate pushdown, which would re-parse the payload for each filter.
        .selectExpr(*df.columns, f"inline(array(struct(intact AS readable, {fields})))")
    )


def parse_timestamped_events(messages: DataFrame) -> DataFrame:
    """Parse complete events from topic messages. ``event_time`` is the producer time, if known."""
    events = filter_not_null(decode(messages), *EVENT_COLUMNS)
    return events.selectExpr("*", "coalesce(sent_at, arrived_at) AS event_time")


def _user_name_sql() -> str:
    parsed = "try_variant_get(json, '$[0].user_name', 'string')"
    return f"coalesce(plain[{SIMPLE_EVENT_FIELD_INDICES['user_name']}], {parsed}, '{NULL_NAME}') AS user_name"


def _number(field: str) -> str:
    data_type = NUMBER_TYPES[field]
    digits = f"btrim(plain[{SIMPLE_EVENT_FIELD_INDICES[field]}], ':, }}')"
    parsed = f"try_variant_get(json, '$[0].{field}', '{data_type}')"
    return f"coalesce(try_cast({digits} AS {data_type}), {parsed}) AS {field}"


def _is_number_sql(field: str) -> str:
    json_text = f"to_json(try_variant_get(json, '$[0].{field}'))"
    return f"({field} IS NOT NULL OR {json_text} RLIKE r'{JSON_NUMBER_PATTERN}')"
