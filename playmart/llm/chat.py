"""Convert multi-party dialogues into training examples, one from each participant's perspective.

The participant becomes the assistant and everyone else a named user, so each participant turn contributes to
the loss exactly once. Only built-in Spark expressions are used.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    floor,
    length,
    lit,
    regexp_replace,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from playmart.llm.columns import sanitize_text
from playmart.llm.numbering import numbered
from playmart.operators.joins import SkewedKeys, skew_join
from playmart.scratch import materialize

# Sort order of messages within a conversation.
_MESSAGE_FIELDS = ("no_turn", "turn", "speaker", "text")


@dataclass(frozen=True)
class ChatTemplate:
    """Message format: ``opening``, the role, a newline, the text, ``closing`` and a newline."""

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>"
    assistant: str = "assistant"
    user: str = "user"
    name_prefix: str = " name="
    system: str = "system"


def render_perspectives(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    part_turns: int = 512,
    system_speaker: str = "system",
    speaker_column: str = "role",
) -> DataFrame:
    """Render each conversation once per participant, with loss spans covering that participant's messages.

    Messages are deduplicated and ordered by ``turn`` (nulls last), then by speaker and text. Null text is treated as
    empty, and no text is truncated or modified. A null speaker is an unnamed user; like the system speaker, it gets
    no rendering of its own. Rows with a null ``conv_id`` form one conversation. Other columns are ignored.

    Conversations longer than ``part_turns`` messages are split into consecutive parts, so no row or task has to hold
    one in full. Concatenating the parts in order gives the full rendering. Empty input returns an empty result.

    Args:
        turns: DataFrame with ``conv_id``, ``turn``, the speaker column and ``text``.

    Returns:
        ``conv_id``, ``participant``, ``part`` (zero-based), ``n_turns``, ``text`` and ``loss_spans``: the
        ``[start, end)`` code point ranges in ``text`` of each of the participant's messages and its closing marker.
    """
    messages = turns.select(
        struct("conv_id").alias("conversation"),
        col("turn").isNull().alias("no_turn"),
        "turn",
        col(speaker_column).cast("string").alias("speaker"),
        sanitize_text("text").alias("text"),
    )
    message_counts = messages.groupBy("conversation").count()
    long_conversations = materialize(
        message_counts.filter(col("count") > part_turns).select("conversation")
    )
    skewed_keys = SkewedKeys(messages, ["conversation"])
    single_part_views = _build_single_part_views(
        skewed_keys.join(messages, long_conversations, "left_anti")
    )
    multipart_views = _build_multipart_views(
        skewed_keys.join(messages, long_conversations, "left_semi"), part_turns
    )
    views = single_part_views.unionByName(multipart_views).filter(
        col("participant") != system_speaker
    )

    rendered_messages = transform(
        "messages", lambda message: _render_message(message, template, system_speaker)
    )
    return views.withColumn("pieces", rendered_messages).select(
        "conversation.conv_id",
        "participant",
        "part",
        size("pieces").alias("n_turns"),
        array_join(
            transform("pieces", lambda m: concat(m.header, m.body, lit("\n"))), ""
        ).alias("text"),
        _loss_spans(col("pieces")).alias("loss_spans"),
    )


def _collect_sorted_messages() -> Column:
    return sort_array(collect_set(struct(*_MESSAGE_FIELDS))).alias("messages")


def _build_single_part_views(messages: DataFrame) -> DataFrame:
    """Return one row per conversation and speaker, for conversations known to fit in a single part."""
    conversations = (
        messages.groupBy("conversation")
        .agg(_collect_sorted_messages())
        .withColumn("part", lit(0).cast("long"))
    )
    return conversations.withColumn(
        "participant", explode(array_distinct("messages.speaker"))
    )


def _build_multipart_views(messages: DataFrame, part_turns: int) -> DataFrame:
    """Split conversations of any length into parts and return one row per part and conversation speaker."""
    messages = numbered(messages.distinct(), ["conversation"], _MESSAGE_FIELDS)
    parts = messages.groupBy(
        "conversation", floor(col("number") / part_turns).alias("part")
    ).agg(_collect_sorted_messages())
    speakers = materialize(
        messages.select("conversation", col("speaker").alias("participant")).distinct()
    )
    return skew_join(parts, speakers, ["conversation"])


def _render_message(
    message: Column, template: ChatTemplate, system_speaker: str
) -> Column:
    is_assistant = message.speaker.eqNullSafe(col("participant"))
    name = concat(
        lit(template.name_prefix), regexp_replace(message.speaker, r"\R", " ")
    )
    role = when(is_assistant, template.assistant).when(
        message.speaker == system_speaker, template.system
    )
    header = concat(
        lit(template.opening),
        role.otherwise(concat_ws("", lit(template.user), name)),
        lit("\n"),
    )
    body = concat(message.text, lit(template.closing))
    return struct(header.alias("header"), body.alias("body"), is_assistant.alias("own"))


def _loss_spans(rendered_messages: Column) -> Column:
    def accumulate_spans(acc: Column, message: Column) -> Column:
        start = acc.offset + length(message.header)
        end = start + length(message.body)
        with_span = array_append(
            acc.spans, struct(start.alias("start"), end.alias("end"))
        )
        return struct(
            (end + 1).alias("offset"),
            when(message.own, with_span).otherwise(acc.spans).alias("spans"),
        )

    initial_value = struct(lit(0), array()).cast(
        "struct<offset: long, spans: array<struct<start: long, end: long>>>"
    )
    return aggregate(
        rendered_messages, initial_value, accumulate_spans, lambda acc: acc.spans
    )
