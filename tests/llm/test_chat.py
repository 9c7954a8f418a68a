"""Tests for chat event replay and lossless round-trip formatting. All chat turns are synthetic."""

import hashlib
import itertools

import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_key,
    get_executed_plan,
    add_conflicting_columns,
)
from triplint.llm.chat import (
    ChatTemplate,
    digest_conversations,
    replay_events,
    format_conversations,
    turns_to_events,
)
from triplint.runtime.frames import create_local_dataframe
from triplint.runtime.session import session_setting


def create_events_df(spark, rows):
    """Create an events DataFrame for a single conversation with one message per turn."""
    schema = {
        "turn": "bigint",
        "seq": "bigint",
        "kind": "string",
        "role": "string",
        "text": "string",
    }
    return create_local_dataframe(spark, rows, schema).withColumns(
        {"conv_id": F.lit(1), "message_id": F.col("turn")}
    )


def turns(spark, rows):
    schema = {"conv_id": "bigint", "turn": "bigint", "role": "string", "text": "string"}
    return turns_to_events(
        add_conflicting_columns(
            create_local_dataframe(spark, rows, schema), "kind", "seq"
        )
    )


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_replays_out_of_order_events_in_sequence(spark):
    events = [
        (0, 1, "message", "user", "Helo"),
        (0, 9, "edit", None, "Hello"),
        (1, 2, "message", "assistant", "Go"),
        (1, 3, "delta", None, " away"),
        (1, 10, "regenerate", None, None),
        (1, 11, "delta", None, "ha"),
        (1, 11, "delta", None, "ha"),
        (1, 12, "delta", None, "ha"),
        (1, 13, "rating", None, "ignored"),
        (1, 14, None, None, "ignored"),
        (2, 4, "message", "user", "withdrawn"),
        (2, 5, "delete", None, None),
        (2, 6, "delta", None, "too late"),
        (3, 7, "delete", "user", None),
        (3, 8, "edit", None, "back"),
        (4, 20, "delta", None, " a start"),
        (4, None, "delta", None, "without"),
        (5, 30, "delta", "tool", "b"),
        (5, 30, "message", "tool", "a"),
    ]
    messages_df = replay_events(
        add_conflicting_columns(
            create_events_df(spark, reversed(events)), "part", "event", "history"
        )
    ).orderBy("turn")
    assert [(row.turn, row.role, row.text) for row in messages_df.collect()] == [
        (0, "user", "Hello"),
        (1, "assistant", "haha"),
        (3, "user", "back"),
        (4, "", "without a start"),
        (5, "tool", "ab"),
    ]


def test_builds_text_and_loss_mask_with_one_shuffle_and_no_python_udf(spark):
    formatted_df = format_conversations(
        turns(spark, [(1, 1, "assistant", "\\</turn>"), (1, 0, "user", "😀")])
    )
    assert get_executed_plan(formatted_df).count(
        "Exchange"
    ) == 1 and "Python" not in get_executed_plan(formatted_df)
    (row,) = formatted_df.collect()
    assert (
        row.formatted
        == "<turn>user<text>😀</turn>\n<turn>assistant<text>\\\\<\\/turn></turn>\n"
    )
    assert [row.formatted[start:end] for start, end in row.loss_spans] == [
        "\\\\<\\/turn>"
    ]


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("<|start|>", "<|sep|>", "<|end|>")]
)
def test_adversarial_and_edge_case_turns_round_trip_across_parts(spark, template):
    fragments = [
        "",
        "\\",
        "<",
        "\n",
        "$1",
        template.opening,
        template.separator,
        template.closing,
        "/turn>",
    ]
    texts = [*map("".join, itertools.product(fragments, repeat=3)), *EDGE_CASE_TEXTS]
    roles = itertools.cycle(
        ["user", "assistant", None, template.separator + "\n", "assistant"]
    )
    conversations = {
        1: [
            (turn, role, text)
            for turn, (role, text) in enumerate(zip(roles, texts), -5)
        ],
        2: [
            (0, "assistant", "a"),
            (0, "assistant", "a"),
            (0, "user", "b"),
            (1, "user", "c"),
            (None, "user", "a"),
        ],
        None: [(0, "user", "no answer")],
    }
    rows = [
        (conv_id, *row)
        for conv_id, conv_turns in conversations.items()
        for row in reversed(conv_turns)
    ]
    formatted_df = format_conversations(turns(spark, rows), template, turns_per_part=50)
    digests = collect_by_key(digest_conversations(formatted_df, template), "conv_id")
    for conv_id, conv_turns in conversations.items():
        assistant_text = "".join(
            text or "" for _, role, text in conv_turns if role == "assistant"
        )
        transcript = "".join(
            f"{role or ''}\n{text or ''}\n" for _, role, text in conv_turns
        )
        assert tuple(digests[conv_id].values())[1:5] == (
            len(conv_turns),
            sha256(transcript),
            len(assistant_text),
            sha256(assistant_text),
        )


def test_skewed_conversation_is_formatted_across_partitions(spark):
    rows = [(1, turn, "user", str(turn)) for turn in range(3_000)] + [
        (2, 0, "user", "other")
    ]
    with session_setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        formatted_df = format_conversations(turns(spark, rows), turns_per_part=100)
        *parts, other_conversation = sorted(
            formatted_df.withColumn("task", F.spark_partition_id()).collect()
        )
    assert "".join(part.formatted for part in parts) == "".join(
        f"<turn>user<text>{n}</turn>\n" for n in range(3_000)
    )
    assert len({part.task for part in parts}) > 4 and other_conversation.conv_id == 2


def test_heavily_edited_message_resolves_to_latest_version(spark):
    edits = [(0, seq, "edit", "user", f"version {seq}") for seq in range(3_000)]
    deltas = [(0, 5, "delta", None, " void"), (0, 3_000, "delta", None, "!")]
    (row,) = format_conversations(
        create_events_df(spark, deltas + edits).repartition(4)
    ).collect()
    assert row.formatted == "<turn>user<text>version 2999!</turn>\n"


def test_handles_empty_event_log(spark):
    assert (
        digest_conversations(
            format_conversations(create_events_df(spark, []))
        ).collect()
        == []
    )


@pytest.mark.parametrize("closing", ["<turn>", "###", "<a<b>"])
def test_rejects_ambiguous_templates(closing):
    with pytest.raises(ValueError):
        ChatTemplate(closing=closing)
