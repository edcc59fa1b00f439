"""Reconstruct conversations from event logs and render them as training text.

A log has one row per event: ``conv_id``, the message's ``turn`` and ``message_id``, and the event's
``seq``, ``kind``, ``role`` and ``text``. The event kinds are:

``message``     creates the message with its initial text
``delta``       appends streamed text
``edit``        replaces the text
``regenerate``  discards the response and restarts it with new initial text
``delete``      deletes the message; any of the above except ``delta`` restores it

The log is partitioned by conversation, sorted by sequence and replayed as a stream in each task.
Conversations are split into parts of ``part_turns`` turns so that very long ones do not cause skew.
"""

import hashlib
import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col, expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

FORMATTED_SCHEMA = (
    "conv_id long, part long, n_turns long, text string,"
    " loss_spans array<struct<start: long, stop: long>>"
)
DIGEST_SCHEMA = (
    "conv_id long, n_turns long, turns_sha256 string,"
    " loss_chars long, loss_sha256 string, formatted_chars long"
)
RESET_EVENT_KINDS = ("message", "edit", "regenerate")
PART_TURNS = 512
OUTPUT_BATCH_ROWS = 256


@dataclass(frozen=True)
class ChatTemplate:
    """A template that renders each turn as ``opener``, role, ``separator``, text, ``closer``.

    In roles and texts, the first character of each ``reserved`` string is escaped as a numeric
    reference such as ``&#60;``, as is the ``&`` of ``&#``. Each marker must begin with a reserved
    string so that message content cannot inject it.
    """

    opener: str = "<|"
    separator: str = "|>\n"
    closer: str = "</s>\n"
    reserved: tuple[str, ...] = ("<|", "|>", "<s>", "</s>", "[INST]", "[/INST]")
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self):
        if not all(
            m.startswith(self.reserved)
            for m in (self.opener, self.separator, self.closer)
        ):
            raise ValueError("Each marker must begin with a reserved string.")

    def escape(self, text: str) -> str:
        """Escape every reserved string in the text."""
        pattern = "|".join(map(re.escape, ("&#", *self.reserved)))
        return re.sub(f"(?s)(?={pattern}).", lambda match: f"&#{ord(match[0])};", text)

    def unescape(self, text: str) -> str:
        """Reverse :meth:`escape`."""
        return re.sub(r"&#(\d+);", lambda match: chr(int(match[1])), text)

    def render(
        self, messages: Iterable[tuple[str, str]]
    ) -> tuple[str, list[tuple[int, int]]]:
        """Render ``(role, text)`` messages and return the text and its character loss spans."""
        turns, spans, offset = [], [], 0
        for role, text in messages:
            header = self.opener + self.escape(role) + self.separator
            body = self.escape(text)
            if role in self.trained_roles:
                spans.append((offset + len(header), offset + len(header) + len(body)))
            turns.append(header + body + self.closer)
            offset += len(turns[-1])
        return "".join(turns), spans

    def parse(self, text: str) -> Iterator[tuple[str, str]]:
        """Parse rendered text back into ``(role, text)`` messages."""
        for turn in text.split(self.closer)[:-1]:
            role, _, body = turn.removeprefix(self.opener).partition(self.separator)
            yield self.unescape(role), self.unescape(body)


def format_conversations(
    events: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    part_turns: int = PART_TURNS,
) -> DataFrame:
    """Render an event log as training text, with one row per conversation part.

    The output columns are ``conv_id``, ``part``, ``n_turns``, ``text`` and ``loss_spans``. Part
    ``p`` starts at turn ``p * part_turns``, and concatenating the parts in order gives the full
    conversation. Messages are ordered by ``turn`` and ``message_id``.

    Duplicate events are applied once. Ties on ``seq`` are broken by kind, role and text. Null
    numbers sort last, and rows with a null ``conv_id`` form one conversation. Null text is treated
    as empty. A message takes its last non-null role, defaulting to an empty string. Events with a
    null or unknown kind are skipped. Texts are never truncated. Other columns are ignored.
    """
    long_cols = [
        col(name).cast("long") for name in ("conv_id", "turn", "message_id", "seq")
    ]
    string_cols = [col(name).cast("string") for name in ("kind", "role", "text")]
    event_log = events.select(*long_cols, *string_cols)
    part = expr(f"(turn - pmod(turn, {part_turns})) div {part_turns}").alias("part")
    event_log = event_log.select("conv_id", part, *event_log.columns[1:]).repartition(
        "conv_id", "part"
    )
    event_log = event_log.sortWithinPartitions(*map(asc_nulls_last, event_log.columns))

    def render_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for key, part_events in groupby(
            (row for row, _ in groupby(rows)), itemgetter(0, 1)
        ):
            histories = (
                history for _, history in groupby(part_events, itemgetter(2, 3))
            )
            replayed = (
                apply_message_events(event[-3:] for event in history)
                for history in histories
            )
            messages = [message for message in replayed if message]
            yield *key, len(messages), *template.render(messages)

    return _map_partition_rows(event_log, render_partition, FORMATTED_SCHEMA)


def apply_message_events(events: Iterable[tuple]) -> tuple[str, str] | None:
    """Reduce ``(kind, role, text)`` events to the final ``(role, text)``, or None if deleted."""
    final_role, chunks, is_deleted = "", [], False
    for kind, role, text in events:
        if kind in RESET_EVENT_KINDS:
            chunks, is_deleted = [text or ""], False
        elif kind == "delta":
            chunks.append(text or "")
        elif kind == "delete":
            is_deleted = True
        else:
            continue
        final_role = final_role if role is None else role
    return (final_role, "".join(chunks)) if chunks and not is_deleted else None


def digest_conversations(
    formatted: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute checksums for validating rendered conversations and their loss masks.

    Each conversation gets its turn count; a SHA-256 over its newline-terminated roles and texts;
    the length and SHA-256 of the unescaped text in its loss spans; and its rendered length. Hashing
    is sequential, so one task streams all parts of a conversation, one part at a time.
    """

    def digest_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, parts in groupby(rows, itemgetter(0)):
            turns_hash = hashlib.sha256()
            loss_hash = hashlib.sha256()
            n_turns = loss_chars = n_chars = 0
            for _, text, spans in parts:
                n_chars += len(text)
                for role, content in template.parse(text):
                    turns_hash.update(f"{role}\n{content}\n".encode())
                    n_turns += 1
                for span in spans:
                    loss_text = template.unescape(text[span["start"] : span["stop"]])
                    loss_hash.update(loss_text.encode())
                    loss_chars += len(loss_text)
            yield conv_id, n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), n_chars

    ordered = formatted.repartition("conv_id")
    ordered = ordered.sortWithinPartitions("conv_id", asc_nulls_last("part"))
    return _map_partition_rows(
        ordered.select("conv_id", "text", "loss_spans"), digest_partition, DIGEST_SCHEMA
    )


def _map_partition_rows(
    df: DataFrame, func: Callable[[Iterator], Iterator], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition's rows, passed in order as an iterator of tuples."""
    struct_type = pa.struct(to_arrow_schema(StructType.fromDDL(schema)))

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(*batch.to_pydict().values(), strict=True)
        )
        for results in batched(func(rows), OUTPUT_BATCH_ROWS):
            yield pa.RecordBatch.from_struct_array(pa.array(results, struct_type))

    return df.mapInArrow(map_batches, schema)
