"""Rendering multi-party conversations for training, once from the side of each participant.

A participant's own messages become the assistant's and are masked in for the loss; everyone else
speaks as a named user. Only built-in functions are used. An ordinary conversation is shuffled once
and rendered within its row, and one too long for a row is cut into segments between messages.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    expr,
    greatest,
    length,
    lit,
    regexp_replace,
    replace,
    size,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from terracut.llm.rows import column
from terracut.operators.joins import prepare_lookup_table, null_safe_join
from terracut.operators.ordering import with_exclusive_running_total

# Every message counts as at least this long, which bounds their number in a segment.
_MIN_MESSAGE_CHARS = 128


@dataclass(frozen=True)
class ChatTemplate:
    """A message is ``start``, its header, a line break, its text, ``end`` and a line break."""

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    system: str = "system"
    assistant: str = "assistant"
    user: str = "user"
    name_prefix: str = " name="

    def defused(self, text: Column) -> Column:
        """Put a space into any marker that a text spells out, so that it can't forge a message."""
        for marker in (self.start, self.end):
            text = replace(text, lit(marker), lit(f"{marker[:1]} {marker[1:]}"))
        return text

    def render(self, message: Column, perspective: Column) -> Column:
        """A message's ``head`` and ``body``, and whether it is the perspective's ``own``."""
        speaker = message["speaker"]
        name = concat(
            lit(self.name_prefix), regexp_replace(self.defused(speaker), r"\R", " ")
        )
        header = (
            when(speaker == perspective, self.assistant)
            .when(speaker == self.system, self.system)
            .otherwise(concat_ws("", lit(self.user), name))
        )
        return struct(
            concat(lit(self.start), header, lit("\n")).alias("head"),
            concat(self.defused(message["text"]), lit(self.end)).alias("body"),
            speaker.eqNullSafe(perspective).alias("own"),
        )


def _loss_spans(rendered: Column) -> Column:
    def advance(so_far: Column, message: Column) -> Column:
        start = so_far["chars"] + length(message["head"])
        end = start + length(message["body"])
        longer = array_append(
            so_far["spans"], struct(start.alias("start"), end.alias("end"))
        )
        spans = when(message["own"], longer).otherwise(so_far["spans"])
        return struct((end + 1).alias("chars"), spans.alias("spans"))

    nothing = expr(
        "struct(0 AS chars, CAST(array() AS array<struct<start: int, end: int>>) AS spans)"
    )
    return aggregate(rendered, nothing, advance)["spans"]


def _segment_conversations(messages: DataFrame, segment_chars: int) -> DataFrame:
    """Each conversation's ``segment`` with its ``messages`` in order, once for each speaker as ``perspective``."""
    in_order = sort_array(collect_set("message")).alias("messages")
    lengths = messages.groupBy("conv_id").agg(F.sum("chars").alias("total"))
    long = prepare_lookup_table(lengths.filter(f"total > {segment_chars}"))
    whole = (
        null_safe_join(messages, long, ["conv_id"], "anti")
        .groupBy("conv_id")
        .agg(in_order)
    )
    whole = whole.selectExpr(
        "*", "0L AS segment", "explode(array_distinct(messages.speaker)) AS perspective"
    )
    if long.isEmpty():
        return whole

    to_cut = null_safe_join(messages, long, ["conv_id"], "semi").distinct()
    placed = with_exclusive_running_total(
        to_cut, ["conv_id"], ["message"], "chars", "before"
    )
    cut = placed.groupBy("conv_id", expr(f"before div {segment_chars} AS segment")).agg(
        in_order
    )
    speakers = prepare_lookup_table(
        placed.selectExpr("conv_id", "message.speaker AS perspective").distinct()
    )
    return whole.unionByName(null_safe_join(cut, speakers, ["conv_id"]))


def render_perspectives(
    conversations: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    segment_chars: int = 1_000_000,
    id_column: str = "conv_id",
    turn_column: str = "turn",
    speaker_column: str = "role",
    text_column: str = "text",
) -> DataFrame:
    """Render every conversation for each of its participants: the speakers other than the system.

    Returns ``conv_id``, ``perspective``, ``segment``, ``n_messages``, the ``text``, and ``loss_spans``:
    the ranges of code points, from 0 and without their end, of the perspective's own texts and their
    end markers. A conversation of up to ``segment_chars`` is the one segment 0. A longer one has a row
    for each such stretch in which a message begins, and their texts in order are the whole dialogue.

    Messages are ordered by turn, null last, and ties by speaker and text. Rows that are equal in all
    four columns are one message. A null text is empty, a null speaker is a user without a name or a
    perspective, and a null id is a conversation of its own. Other columns are ignored. A conversation
    without participants gives no rows, and neither does an empty table.
    """
    turn = column(turn_column)
    speaker = column(speaker_column).cast("string")
    text = coalesce(column(text_column).cast("string"), lit(""))
    message = struct(
        turn.isNull().alias("last"),
        turn.alias("turn"),
        speaker.alias("speaker"),
        text.alias("text"),
    )
    chars = greatest(
        length(text) + zeroifnull(length(speaker)), lit(_MIN_MESSAGE_CHARS)
    )
    messages = conversations.select(
        column(id_column).alias("conv_id"),
        message.alias("message"),
        chars.alias("chars"),
    )

    perspective = col("perspective")
    views = _segment_conversations(messages, segment_chars).filter(
        perspective != template.system
    )
    views = views.withColumn(
        "rendered", transform("messages", lambda one: template.render(one, perspective))
    )
    lines = transform(
        "rendered", lambda one: concat(one["head"], one["body"], lit("\n"))
    )
    return views.select(
        "conv_id",
        "perspective",
        "segment",
        size("rendered").alias("n_messages"),
        concat_ws("", lines).alias("text"),
        _loss_spans(col("rendered")).alias("loss_spans"),
    )
