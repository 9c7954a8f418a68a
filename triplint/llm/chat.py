"""Rebuild conversations from event logs and render them for training, using only built-in Spark functions.

An event log has ``conv_id``, ``turn``, ``message_id``, ``seq``, ``kind``, ``role`` and ``text``. The first three form
the message key, and a message's events are applied in ``seq`` order:

- ``message``, ``edit`` and ``regenerate`` overwrite the message text;
- ``delta`` appends its text, as in a streamed response;
- ``delete`` removes the message until a later overwrite restores it.

Events are shuffled once, by conversation. Each conversation is rendered in parts of ``turns_per_part`` turns, which
concatenate in order to the full text. A conversation too large for one task is partitioned by message, then by part.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from triplint.llm.corpus import null_to_empty
from triplint.operators.colocation import apply_colocated

TURNS_PER_PART = 256

_EVENT_KINDS = ("message", "edit", "regenerate", "delta", "delete")


@dataclass(frozen=True)
class ChatTemplate:
    """A template that formats each turn as ``<opening>role<separator>text<closing>`` followed by a newline.

    Roles and texts are escaped: backslashes are doubled, and a control string gets a backslash after its ``<``. This
    prevents text from injecting a turn. Dropping the backslash from each escape sequence restores the original.
    """

    opening: str = "<turn>"
    separator: str = "<text>"
    closing: str = "</turn>"
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self):
        controls = {self.opening, self.separator, self.closing}
        if len(controls) < 3 or not all(
            re.fullmatch(r"<[^<>\\]+>", control) for control in controls
        ):
            raise ValueError(
                "A template needs three different control strings of the form <name>"
            )

    def escape(self, text: Column) -> Column:
        text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
        for control in (self.opening, self.separator, self.closing):
            text = F.replace(text, F.lit(control), F.lit("<\\" + control[1:]))
        return text

    @staticmethod
    def unescape(text: Column) -> Column:
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")

    def turns(self, formatted: Column) -> Column:
        """Parse rendered text into an array of turns, each with ``role`` and ``text``."""

        def parse_turn(turn: Column) -> Column:
            role = F.substr(
                F.substring_index(turn, self.separator, 1), F.lit(len(self.opening) + 1)
            )
            text = F.substring_index(turn, self.separator, -1)
            return F.struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        return F.transform(
            F.array_remove(F.split(formatted, rf"\Q{self.closing}\E\n"), ""), parse_turn
        )

    def trained_text(self, formatted: Column, loss_spans: Column) -> Column:
        """Return all text covered by the loss mask, unescaped."""
        masked = F.transform(
            loss_spans,
            lambda span: F.substr(formatted, span.start + 1, span.end - span.start),
        )
        return self.unescape(F.array_join(masked, ""))


DEFAULT_TEMPLATE = ChatTemplate()


def turns_to_events(turns: DataFrame) -> DataFrame:
    """Convert a table of ``conv_id``, ``turn``, ``role`` and ``text`` to a log with one ``message`` event per row."""
    return turns.select("conv_id", "turn", "role", "text").withColumns(
        {
            "message_id": F.monotonically_increasing_id(),
            "seq": F.lit(0),
            "kind": F.lit("message"),
        }
    )


def replay_events(events: DataFrame, turns_per_part: int = TURNS_PER_PART) -> DataFrame:
    """Return the final state of each message: ``conv_id``, ``part``, ``turn``, ``role`` and ``text``.

    Redelivered events are deduplicated. Events with the same ``seq`` are applied with deltas last, and otherwise
    ordered by kind, role and text; a null ``seq`` sorts first. Events with an unknown or null kind are ignored. The
    latest non-null role is used. A missing role or text becomes an empty string, null keys are grouped like any other
    key, and other columns are ignored.

    Only the latest overwrite matters, so memory use does not grow with the number of edits. The aggregation state for
    a message is that event plus the message's deltas.
    """
    valid_events = events.where(F.col("kind").isin(*_EVENT_KINDS)).select(
        "conv_id",
        F.floor(F.col("turn") / turns_per_part).alias("part"),
        "turn",
        "message_id",
        F.struct(
            "seq", (F.col("kind") == "delta").alias("appends"), "kind", "role", "text"
        ).alias("event"),
    )
    event, reset = F.col("event"), F.col("reset")
    messages = valid_events.groupBy("conv_id", "part", "turn", "message_id").agg(
        F.max(F.when(~event.appends, event)).alias("reset"),
        F.sort_array(F.collect_set(F.when(event.appends, event))).alias("deltas"),
        F.max(F.when(F.isnotnull(event.role), event.dropFields("text"))).role.alias(
            "role"
        ),
    )
    deltas_since_reset = F.filter(
        "deltas", lambda delta: F.isnull(reset) | (delta > reset)
    )
    return messages.where(~reset.kind.eqNullSafe("delete")).select(
        "conv_id",
        "part",
        "turn",
        null_to_empty("role").alias("role"),
        F.concat_ws("", reset.text, deltas_since_reset.text).alias("text"),
    )


def render_messages(
    messages: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE
) -> DataFrame:
    """Render replayed messages as one row per ``conv_id`` and ``part``, with ``formatted`` and ``loss_spans``.

    Messages are ordered by turn, then by role and text. Messages with a null turn form a final part with a null part
    number. Each span covers the text of a turn from a trained role, as zero-based, end-exclusive code point offsets.
    """
    prefix = F.concat(
        F.lit(template.opening),
        template.escape(F.col("role")),
        F.lit(template.separator),
    )
    suffix = template.closing + "\n"
    turns = messages.withColumns(
        {"head": prefix, "text": template.escape(F.col("text"))}
    )

    window = Window.partitionBy("conv_id", "part").orderBy("turn", "role", "text")
    length = F.length("head") + F.length("text") + len(suffix)
    end = F.sum(length).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ) - len(suffix)
    turns_with_offsets = turns.withColumn("end", end.cast("int"))

    rendered_turn = F.struct(
        "end", F.concat("head", "text", F.lit(suffix)).alias("turn")
    )
    span = F.struct((F.col("end") - F.length("text")).alias("start"), "end")
    return turns_with_offsets.groupBy("conv_id", "part").agg(
        F.array_join(F.sort_array(F.collect_list(rendered_turn)).turn, "").alias(
            "formatted"
        ),
        F.sort_array(
            F.collect_list(F.when(F.col("role").isin(*template.trained_roles), span))
        ).alias("loss_spans"),
    )


def format_conversations(
    events: DataFrame,
    template: ChatTemplate = DEFAULT_TEMPLATE,
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Replay and render an event log. Empty logs and conversations with no remaining messages produce no rows."""
    log = events.select("conv_id", "turn", "message_id", "seq", "kind", "role", "text")
    return apply_colocated(
        log,
        ["conv_id"],
        lambda df: render_messages(replay_events(df, turns_per_part), template),
    )


def digest_conversations(
    rendered: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE
) -> DataFrame:
    """Parse rendered parts and compute counts and SHA-256 digests for validation against the source.

    A digest covers a whole conversation, so unlike formatting, this check collects each conversation into one row.
    """
    turns = template.turns(F.col("formatted"))
    parts = rendered.select(
        "conv_id",
        "part",
        F.length("formatted").alias("chars"),
        F.transform(
            turns, lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit(""))
        ).alias("turns"),
        template.trained_text(F.col("formatted"), F.col("loss_spans")).alias("trained"),
    )

    def compute_digest(text: Column) -> Column:
        sorted_parts = F.sort_array(
            F.collect_list(F.struct(F.isnull("part"), "part", text.alias("text")))
        )
        return F.sha2(F.array_join(sorted_parts.text, ""), 256)

    return parts.groupBy("conv_id").agg(
        F.sum(F.size("turns")).alias("n_turns"),
        compute_digest(F.array_join("turns", "")).alias("turns_sha256"),
        F.sum(F.length("trained")).alias("loss_chars"),
        compute_digest(F.col("trained")).alias("loss_sha256"),
        F.sum("chars").alias("formatted_chars"),
    )
