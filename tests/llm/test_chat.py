"""Tests for replaying event logs and rendering conversations. All chat turns are synthetic."""

import hashlib
import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from kindred.llm.chat import ChatTemplate, digest_conversations, format_conversations
from tests.helpers import make_df
from tests.llm.corpora import with_conflicting_columns

EVENT_SCHEMA = (
    "conv_id bigint, turn bigint, message_id bigint, seq bigint,"
    " kind string, role string, text string"
)
ADVERSARIAL_FRAGMENTS = [
    *ChatTemplate().reserved,
    "&",
    "#",
    "60;",
    "&#38;",
    "<",
    "|",
    ">",
    "\n",
    "s",
    "😀",
]
ADVERSARIAL_TEXT_STRATEGY = st.lists(st.sampled_from(ADVERSARIAL_FRAGMENTS)).map(
    "".join
)


def formatted(spark, events, **options):
    shuffled = random.Random(0).sample(events, len(events))
    return format_conversations(
        with_conflicting_columns(make_df(spark, shuffled, EVENT_SCHEMA)), **options
    )


def test_applies_deltas_edits_regenerations_and_deletions(spark):
    history = [
        (0, "message", "user", "Helo"),
        (1, "message", "assistant", "Wh"),
        (1, "delta", None, "at?"),
        (0, "edit", None, "Hello"),
        (1, "regenerate", None, None),
        (1, "delta", None, "Hi "),
        (2, "message", "user", "oops"),
        (1, "delta", None, "there"),
        (2, "delete", None, None),
        (2, "delta", None, "late"),
    ]
    events = [(5, turn, 0, seq, *rest) for seq, (turn, *rest) in enumerate(history)]
    [row] = formatted(spark, events + events[5:8]).collect()
    assert (row.n_turns, row.text) == (
        2,
        "<|user|>\nHello</s>\n<|assistant|>\nHi there</s>\n",
    )
    assert [row.text[start:stop] for start, stop in row.loss_spans] == ["Hi there"]


def test_handles_nulls_and_ties(spark):
    events = [
        (None, None, None, None, "message", None, None),
        (1, None, 0, 0, "message", "user", "last"),
        (1, 0, None, 0, "message", "user", "second"),
        (1, 0, 0, None, "delta", "assistant", "c"),
        (1, 0, 0, 1, "delta", "assistant", "b"),
        (1, 0, 0, 1, "delta", "assistant", "a"),
        (1, 0, 0, 2, None, "user", "skipped"),
        (2, -1, 0, 0, "typing", "user", "skipped"),
    ]
    parts = formatted(spark, events).collect()
    assert {row[:2]: list(ChatTemplate().parse(row.text)) for row in parts} == {
        (None, None): [("", "")],
        (1, 0): [("assistant", "abc"), ("user", "second")],
        (1, None): [("user", "last")],
        (2, -1): [],
    }


def test_long_conversation_is_split_into_parts_and_round_trips(spark):
    turns = [(("user", "assistant")[n % 2], f"turn {n} </s>") for n in range(3000)]
    turns.append(("assistant", "é" * 1_000_000))
    parts = formatted(
        spark, [(1, n, 0, n, "message", *turn) for n, turn in enumerate(turns)]
    )
    assert sorted(row.n_turns for row in parts.collect()) == [441] + [512] * 5

    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    assistant_text = "".join(text for role, text in turns if role == "assistant")
    [digest] = digest_conversations(parts).collect()
    assert (digest.n_turns, digest.loss_chars) == (len(turns), len(assistant_text))
    assert digest.turns_sha256 == hashlib.sha256(transcript.encode()).hexdigest()
    assert digest.loss_sha256 == hashlib.sha256(assistant_text.encode()).hexdigest()


def test_handles_empty_input(spark):
    assert digest_conversations(formatted(spark, [])).count() == 0


@given(
    st.lists(
        st.tuples(
            st.just("assistant") | ADVERSARIAL_TEXT_STRATEGY, ADVERSARIAL_TEXT_STRATEGY
        )
    )
)
def test_render_and_parse_round_trip(messages):
    template = ChatTemplate()
    text, spans = template.render(messages)
    assert list(template.parse(text)) == messages
    loss_texts = [text[start:stop] for start, stop in spans]
    assert not any(
        token in loss_text for loss_text in loss_texts for token in template.reserved
    )
    assistant_texts = [content for role, content in messages if role == "assistant"]
    assert list(map(template.unescape, loss_texts)) == assistant_texts


def test_template_rejects_unreserved_marker():
    with pytest.raises(ValueError, match="reserved"):
        ChatTemplate(closer="END")
