"""Build chat training examples from each participant's perspective, using only DataFrame operations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylake.llm.totals import with_running_totals
from tallylake.operators.joins import join_null_safe
from tallylake.session import materialize

START, END = "<|im_start|>", "<|im_end|>"
UNKNOWN_SPEAKER = "unknown"

# Maximum markup overhead per turn, excluding the text and speaker name.
_MARKUP_CHARS = len(f"{START}user name=\n{END}\n")
_TURN_COLUMNS = ["conv_id", "turn", "speaker", "digest"]


def rotate_perspectives(
    turns: DataFrame,
    speaker: str = "role",
    system: str = "system",
    part_chars: int | None = None,
) -> DataFrame:
    """Render each conversation once per participant, with that participant as assistant and the others as named users.

    `turns` has `conv_id`, `turn`, `text` and the `speaker` column; every speaker except `system` is a
    participant. The result has `conv_id`, `participant`, `part`, `n_turns`, the ChatML `text`, and
    its loss mask: `loss_spans`, the half-open character ranges of the participant's own messages and
    end tokens, which total `loss_chars` characters. By default, each conversation is returned whole as
    part 0. Set `part_chars` if a conversation may be too long for a single row: it is then split at
    turn boundaries, grouping turns that start in the same window of `part_chars` characters. The parts
    are built in parallel and concatenate to the full conversation.

    Turns are ordered by `turn` (nulls last), then by speaker and text hash. Duplicate rows are dropped.
    Null text is treated as empty, a null speaker becomes "unknown", and null ids form one conversation.
    Conversations with only system turns produce no rows. Special tokens in names or text are escaped.
    Other columns are ignored, and empty input produces empty output.
    """
    speaker_name = F.coalesce(F.col(speaker).cast("string"), F.lit(UNKNOWN_SPEAKER))
    messages = turns.select(
        "conv_id",
        "turn",
        speaker_name.alias("speaker"),
        _escape_special_tokens(F.coalesce("text", F.lit(""))).alias("text"),
    )
    messages = messages.withColumns(
        {
            "digest": F.xxhash64("text"),
            "chars": F.length("text") + F.length("speaker") + _MARKUP_CHARS,
        }
    )
    views = (
        _build_single_part_views(messages, system)
        if part_chars is None
        else _build_chunked_views(messages, system, part_chars)
    )
    segments = views.withColumn(
        "turns", F.transform("turns", lambda turn: _render_segment(turn, system))
    )
    rendered = segments.select(
        "conv_id",
        "participant",
        "part",
        F.size("turns").alias("n_turns"),
        F.array_join(
            F.transform(
                "turns", lambda s: F.concat(s["header"], s["body"], F.lit("\n"))
            ),
            "",
        ).alias("text"),
        _loss_spans(F.col("turns")).alias("loss_spans"),
    )
    loss_chars = F.aggregate(
        "loss_spans", F.lit(0), lambda total, span: total + span["stop"] - span["start"]
    )
    return rendered.withColumn("loss_chars", loss_chars)


def _build_chunked_views(
    messages: DataFrame, system: str, part_chars: int
) -> DataFrame:
    # Materialize so Spark knows the actual size and only broadcasts the ids when they are small enough.
    long_ids = materialize(
        messages.groupBy("conv_id")
        .agg(F.sum("chars").alias("all"))
        .filter(F.col("all") > part_chars)
    )
    short_convs, long_convs = (
        join_null_safe(messages, long_ids, ["conv_id"], how)
        for how in ("left_anti", "left_semi")
    )
    return _build_single_part_views(short_convs, system).unionByName(
        _build_multipart_views(long_convs, system, part_chars)
    )


def _build_single_part_views(messages: DataFrame, system: str) -> DataFrame:
    """Collect the `turns` of single-part conversations into one row per `participant`, using a single shuffle."""
    conversations = messages.groupBy("conv_id").agg(_collect_sorted_turns())
    participant = F.explode(
        F.array_except("turns.speaker", F.array(F.lit(system)))
    ).alias("participant")
    return conversations.select(
        "conv_id", F.lit(0).cast("long").alias("part"), "turns", participant
    )


def _build_multipart_views(
    messages: DataFrame, system: str, part_chars: int
) -> DataFrame:
    """Collect `turns` into one row per `participant` and `part`. Parts are assigned from lengths, without shuffling text."""
    lengths = materialize(messages.select(*_TURN_COLUMNS, "chars").distinct())
    sort_order = [F.asc_nulls_last("turn"), F.col("speaker"), F.col("digest")]
    turn_parts = with_running_totals(
        lengths, sort_order, {"until": F.col("chars")}, by=["conv_id"]
    )
    turn_parts = materialize(
        turn_parts.select(
            *_TURN_COLUMNS,
            F.floor((F.col("until") - F.col("chars")) / part_chars).alias("part"),
        )
    )
    parts = (
        join_null_safe(messages, turn_parts, _TURN_COLUMNS, "inner")
        .groupBy("conv_id", "part")
        .agg(_collect_sorted_turns())
    )
    participants = lengths.filter(F.col("speaker") != system).select(
        "conv_id", F.col("speaker").alias("participant")
    )
    return join_null_safe(
        parts, materialize(participants.distinct()), ["conv_id"], "inner"
    )


def _collect_sorted_turns() -> Column:
    turn = F.struct(
        F.col("turn").isNull().alias("unnumbered"), "turn", "speaker", "digest", "text"
    )
    return F.sort_array(F.collect_set(turn)).alias("turns")


def _escape_special_tokens(text: Column) -> Column:
    return F.replace(text, F.lit("<|im_"), F.lit("<| im_"))


def _render_segment(turn: Column, system: str) -> Column:
    is_assistant = turn["speaker"] == F.col("participant")
    named_user = F.concat(
        F.lit("user name="),
        F.regexp_replace(_escape_special_tokens(turn["speaker"]), r"\s", "_"),
    )
    role = (
        F.when(is_assistant, "assistant")
        .when(turn["speaker"] == system, "system")
        .otherwise(named_user)
    )
    return F.struct(
        F.concat(F.lit(START), role, F.lit("\n")).alias("header"),
        F.concat(turn["text"], F.lit(END)).alias("body"),
        is_assistant.alias("own"),
    )


def _loss_spans(segments: Column) -> Column:
    def accumulate_spans(acc: Column, segment: Column) -> Column:
        start = acc["at"] + F.length(segment["header"])
        stop = start + F.length(segment["body"])
        extended_spans = F.array_append(
            acc["spans"], F.struct(start.alias("start"), stop.alias("stop"))
        )
        spans = F.when(segment["own"], extended_spans).otherwise(acc["spans"])
        return F.struct((stop + 1).alias("at"), spans.alias("spans"))

    initial_state = F.struct(
        F.lit(0).alias("at"),
        F.array().cast("array<struct<start: int, stop: int>>").alias("spans"),
    )
    return F.aggregate(segments, initial_state, accumulate_spans)["spans"]
