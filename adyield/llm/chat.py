"""Build training examples from multi-party conversations, with each participant as the assistant.

Uses only built-in Spark functions, so no Python runs on the executors.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    floor,
    format_string,
    length,
    lit,
    monotonically_increasing_id,
    nullif,
    regexp_replace,
    size,
    sort_array,
    struct,
    transform,
    trim,
    when,
)

from adyield.operators.joins import join_skewed
from adyield.operators.running import add_running_aggregates
from adyield.sources.scratch import materialize

SYSTEM = "system"
UNKNOWN_SPEAKER = "unknown"

# Null-safe join keys derived from the conversation id.
_CONVERSATION_KEYS = ["has_id", "conversation"]
_TURN_ORDER = ["turn", "speaker", "text"]


@dataclass(frozen=True)
class ChatTemplate:
    """Delimiters around each turn's text. Defaults to ChatML; ``%s`` is the user's name."""

    system: str = "<|im_start|>system\n"
    assistant: str = "<|im_start|>assistant\n"
    user: str = "<|im_start|>user name=%s\n"
    end: str = "<|im_end|>"
    separator: str = "\n"


def _normalize_turns(turns: DataFrame) -> DataFrame:
    role = trim(regexp_replace(col("role").cast("string"), r"\s+", " "))
    return turns.select(
        col("conv_id").isNotNull().alias("has_id"),
        coalesce(col("conv_id").cast("long"), lit(0)).alias("conversation"),
        col("turn").cast("long").alias("turn"),
        coalesce(nullif(role, lit("")), lit(UNKNOWN_SPEAKER)).alias("speaker"),
        coalesce(col("text").cast("string"), lit("")).alias("text"),
    )


def _collect_turns(turns: DataFrame, part: Column) -> DataFrame:
    sorted_turns = sort_array(collect_list(struct(*_TURN_ORDER)))
    return turns.groupBy(*_CONVERSATION_KEYS, part.cast("long").alias("part")).agg(
        sorted_turns.alias("turns")
    )


def _parts_by_participant(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Return one row of sorted ``turns`` per part and ``participant`` of each conversation."""
    turn_counts = turns.groupBy(*_CONVERSATION_KEYS).count()
    long_conversations = materialize(turn_counts.filter(col("count") > turns_per_part))
    flagged_turns = join_skewed(
        turns, long_conversations, _CONVERSATION_KEYS, _TURN_ORDER, "left"
    )
    parts = _collect_turns(
        flagged_turns.filter(col("count").isNull()), lit(0)
    ).withColumn("participant", explode(array_distinct("turns.speaker")))
    if long_conversations.isEmpty():
        return parts
    # The row number is a tiebreaker, so even duplicate turns can be split across blocks.
    turns_to_split = flagged_turns.filter(col("count").isNotNull())
    numbered_turns = add_running_aggregates(
        turns_to_split.withColumn("row_no", monotonically_increasing_id()).transform(
            materialize
        ),
        _CONVERSATION_KEYS,
        [*_TURN_ORDER, "row_no"],
        {"place": (F.sum, lit(1))},
    )
    speakers = turns_to_split.select(
        *_CONVERSATION_KEYS, col("speaker").alias("participant")
    ).distinct()
    split_parts = _collect_turns(
        numbered_turns, floor((col("place") - 1) / turns_per_part)
    )
    return parts.unionByName(
        join_skewed(split_parts, materialize(speakers), _CONVERSATION_KEYS, ["part"])
    )


def _render_turn(turn: Column, template: ChatTemplate) -> Column:
    is_assistant = turn["speaker"] == col("participant")
    header = (
        when(is_assistant, template.assistant)
        .when(turn["speaker"] == SYSTEM, template.system)
        .otherwise(format_string(template.user, turn["speaker"]))
    )
    text = concat(header, turn["text"], lit(template.end + template.separator))
    return struct(
        is_assistant.alias("own"), length(header).alias("header"), text.alias("text")
    )


def _build_mask_spans(rendered: Column, template: ChatTemplate) -> Column:
    def accumulate_spans(acc: Column, turn: Column) -> Column:
        turn_end = acc["length"] + length(turn["text"])
        span = struct(
            (acc["length"] + turn["header"]).alias("start"),
            (turn_end - len(template.separator)).alias("end"),
        )
        spans = when(turn["own"], array_append(acc["spans"], span))
        return struct(
            turn_end.alias("length"), spans.otherwise(acc["spans"]).alias("spans")
        )

    empty_spans = array().cast("array<struct<start: int, end: int>>")
    initial = struct(lit(0).alias("length"), empty_spans.alias("spans"))
    return aggregate(rendered, initial, accumulate_spans)["spans"]


def rotate_perspectives(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 1024,
) -> DataFrame:
    """Render each conversation once per participant, with that participant as the assistant.

    Reads ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Every role except
    ``system`` is a participant. The other participants appear as users named after their roles.

    Returns ``conv_id``, ``participant``, ``part``, ``n_turns``, ``text``, the loss ``mask`` and
    ``n_trained``, the number of characters the mask covers. The mask lists zero-based,
    end-exclusive character spans of the participant's messages, including their end markers.

    Conversations with more than ``turns_per_part`` turns are split into parts that concatenate in
    order to the full conversation, so no task holds more than one part at a time. All other
    conversations have a single part, numbered 0.

    Turns are sorted by number (nulls first), then role and text, and are not deduplicated. Null
    text is treated as empty, a null or blank role becomes ``unknown``, and rows with a null id form
    one conversation. Conversations with only system turns produce no rows.
    """
    rendered = (
        _parts_by_participant(_normalize_turns(turns), turns_per_part)
        .filter(col("participant") != SYSTEM)
        .withColumn(
            "rendered", transform("turns", lambda turn: _render_turn(turn, template))
        )
    )
    examples = rendered.select(
        when(col("has_id"), col("conversation")).alias("conv_id"),
        "participant",
        "part",
        size("rendered").alias("n_turns"),
        array_join("rendered.text", "").alias("text"),
        _build_mask_spans(col("rendered"), template).alias("mask"),
    )
    n_trained = aggregate(
        "mask", lit(0), lambda acc, span: acc + span["end"] - span["start"]
    )
    return examples.withColumn("n_trained", n_trained)
