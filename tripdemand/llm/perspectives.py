"""Build chat training examples from multi-speaker conversations, one per speaker's perspective.

Turns are rendered in ChatML format using only DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripdemand.functions.columns import quoted, make_struct
from tripdemand.llm.joins import salted_join, broadcast_if_small
from tripdemand.llm.storage import materialize
from tripdemand.operators.ordering import add_row_numbers

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

_TURN_ORDER = ("unnumbered", "turn", "speaker", "text")


def rotate_perspectives(
    turns: DataFrame,
    *,
    conversation_column: str = "conv_id",
    order_column: str = "turn",
    speaker_column: str = "role",
    text_column: str = "text",
    system_speaker: str = "system",
    turns_per_part: int = 512,
) -> DataFrame:
    """Render each conversation once per participant, with that speaker as assistant and the others as named users.

    Returns ``conv_id``, ``assistant`` (the speaker), a zero-based ``part``, ``part_count``, ``n_turns``, ``text`` and
    ``mask``: the loss mask, as half-open character spans covering the assistant's texts and their end markers.
    Spans are computed from lengths, so markers embedded in a text cannot shift them. Conversations longer than
    ``turns_per_part`` turns are split into parts, and every part is rendered for every participant.

    System turns keep the system role, and turns with a null speaker are attributed to an unnamed user. Neither
    counts as a participant, so a conversation with only such turns produces no rows. Null text is treated as empty
    and text is never truncated. Null turn numbers sort last, ties are broken by speaker and text, and duplicate
    rows are all rendered. Rows with a null conversation id form one conversation. Other columns are ignored.
    Empty input gives empty output.
    """
    rows = turns.select(
        make_struct(id=quoted(conversation_column)).alias("conversation"),
        quoted(order_column).isNull().alias("unnumbered"),
        quoted(order_column).alias("turn"),
        quoted(speaker_column).cast("string").alias("speaker"),
        F.coalesce(quoted(text_column), F.lit("")).alias("text"),
    )
    long_convs = materialize(
        rows.groupBy("conversation").count().filter(F.col("count") > turns_per_part),
        "long-conversations",
    )
    lookup = broadcast_if_small(long_convs)
    views = _build_single_part_views(rows.join(lookup, "conversation", "left_anti"))
    if not long_convs.isEmpty():
        views = views.unionByName(
            _build_multipart_views(
                rows.join(lookup, "conversation", "left_semi"),
                long_convs,
                turns_per_part,
            )
        )
    return _render(views.filter(F.col("assistant") != system_speaker), system_speaker)


def _collect_sorted_turns() -> Column:
    return F.sort_array(F.collect_list(F.struct(*_TURN_ORDER))).alias("turns")


def _build_single_part_views(rows: DataFrame) -> DataFrame:
    """Build one row per speaker for conversations that fit in a single part, shuffling the text only once."""
    conversations = rows.groupBy("conversation").agg(_collect_sorted_turns())
    views = conversations.withColumn(
        "assistant", F.explode(F.array_distinct("turns.speaker"))
    )
    return views.withColumns(
        {"part": F.lit(0).cast("long"), "part_count": F.lit(1).cast("long")}
    )


def _build_multipart_views(
    rows: DataFrame, turn_counts: DataFrame, turns_per_part: int
) -> DataFrame:
    """Build one row per part and speaker for long conversations.

    Turns are numbered over sorted range partitions rather than per conversation.
    """
    numbered = add_row_numbers(rows, ["conversation", *_TURN_ORDER], "number")
    conv_stats = numbered.groupBy("conversation").agg(
        F.min("number").alias("first"),
        F.ceil(F.count("*") / turns_per_part).alias("part_count"),
    )
    part = F.floor((F.col("number") - F.col("first")) / turns_per_part)
    turns_with_stats = salted_join(
        numbered, conv_stats, "conversation", sizes=turn_counts, spread_by="number"
    )
    parts = turns_with_stats.groupBy(
        "conversation", part.alias("part"), "part_count"
    ).agg(_collect_sorted_turns())
    speakers = numbered.select(
        "conversation", F.col("speaker").alias("assistant")
    ).distinct()
    return salted_join(
        parts, speakers, "conversation", sizes=turn_counts, spread_by="part"
    )


def _render(views: DataFrame, system_speaker: str) -> DataFrame:
    def render_turn(turn: Column) -> Column:
        is_assistant = turn["speaker"].eqNullSafe(F.col("assistant"))
        role = (
            F.when(is_assistant, "assistant")
            .when(turn["speaker"] == system_speaker, "system")
            .otherwise(
                F.concat_ws(
                    " name=",
                    F.lit("user"),
                    F.regexp_replace(turn["speaker"], r"\s+", "_"),
                )
            )
        )
        header = F.concat(F.lit(TURN_START), role, F.lit("\n"))
        return make_struct(
            own=is_assistant, head=header, body=F.concat(turn["text"], F.lit(TURN_END))
        )

    def add_span(acc: Column, segment: Column) -> Column:
        start = acc["length"] + F.length(segment["head"])
        end = start + F.length(segment["body"])
        spans = F.when(
            segment["own"],
            F.array_append(acc["spans"], make_struct(start=start, end=end)),
        )
        return make_struct(length=end + 1, spans=spans.otherwise(acc["spans"]))

    initial_acc = make_struct(
        length=F.lit(0), spans=F.array().cast("array<struct<start: int, end: int>>")
    )
    lines = F.transform(
        "segments",
        lambda segment: F.concat(segment["head"], segment["body"], F.lit("\n")),
    )
    return views.withColumn("segments", F.transform("turns", render_turn)).select(
        F.col("conversation.id").alias("conv_id"),
        "assistant",
        "part",
        "part_count",
        F.size("segments").alias("n_turns"),
        F.array_join(lines, "").alias("text"),
        F.aggregate("segments", initial_acc, add_span)["spans"].alias("mask"),
    )
