"""Repair the structure of conversations so that each one can be used as a chat example.

Spark sorts the turns, detects faults and applies the edits. Only role initials and fault codes are
passed to `edit_search`, so the text stays in the JVM. A conversation of typical length is shuffled
once. A long one is split into parts, whose minimum-cost paths are combined by tree reduction. This
gives every part its start and end state, so the result is still the exact optimum.
"""

import hashlib
import itertools
import math
from collections.abc import Callable, Iterator
from functools import cache, lru_cache
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from tallylake.llm import edit_search
from tallylake.llm.edit_search import (
    BLANK,
    DONE,
    DUPLICATE,
    SOUND,
    START,
    TRUNCATED,
    Step,
)
from tallylake.llm.totals import with_running_totals
from tallylake.llm.words import WHITE_SPACE
from tallylake.operators.joins import join_null_safe
from tallylake.session import materialize

METRIC_COLUMNS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")

_PART_KEY = ["conv_id", "part"]
_STEP_SCHEMA = "array<struct<source: int, target: int, cost: long, audit: string>>"
_PLAN_SCHEMA = (
    "struct<cost: long, audit: string, turns: array<struct<place: int, role: string>>>"
)


def repair_conversations(turns: DataFrame, turns_per_part: int = 32) -> DataFrame:
    """Repair each conversation so it is empty, or an optional system turn followed by user/assistant pairs.

    `turns` has columns `conv_id`, `turn`, `role` and `text`. Each turn gets the first fault that applies:
    `blank`, `duplicate` (same role and text as an earlier turn), or `truncated` (does not end in one of
    `.!?`). Keeping a turn costs 0, changing its role to user or assistant 3, deleting it 4, and inserting
    an empty turn 3. Blank and duplicate turns are always deleted, and retaining a truncated turn costs
    an extra 3. Roles are compared by initial. The minimum-cost repair is applied, with ties broken by
    the lexicographically smallest `audit`.

    Returns one row per zero-based `part` of at most `turns_per_part` input turns, with `conv_id`, `part`,
    `is_last`, the repaired `turns` (role and text), `audit`, and the `METRIC_COLUMNS`. `gaps` counts
    missing turn numbers, and `illegal` counts invalid transitions between adjacent roles. Summing and
    concatenating a conversation's parts gives the same result for any `turns_per_part`.

    Turns are ordered by `turn` (nulls first), then role and text. A null role or text is treated as a
    single space, null ids form one conversation, and a repeated row is a duplicate. Texts may be of any
    length, other columns are ignored, and empty input produces empty output.
    """
    if turns_per_part < 2:
        raise ValueError("A part must hold at least two turns.")
    string_cols = [
        F.coalesce(F.col(name).cast("string"), F.lit(" ")).alias(name)
        for name in ("role", "text")
    ]
    normalized_turns = turns.select("conv_id", F.col("turn").cast("long"), *string_cols)
    # Materialize so that Spark knows the size and broadcasts it only when it is small.
    long_convs = materialize(
        normalized_turns.groupBy("conv_id")
        .count()
        .where(F.col("count") > turns_per_part)
    )
    parts = _build_single_parts(
        join_null_safe(normalized_turns, long_convs, ["conv_id"], "left_anti")
    )
    if max_turns := long_convs.agg(F.max("count")).first()[0]:
        split_parts = materialize(
            _split_into_parts(
                join_null_safe(normalized_turns, long_convs, ["conv_id"], "inner"),
                turns_per_part,
            )
        )
        steps = split_parts.select(
            *_PART_KEY,
            _make_arrow_udf(_make_cached_step_composer, _STEP_SCHEMA)(
                "initials", "faults", "is_last"
            ).alias("step"),
        )
        boundary_states = _resolve_boundary_states(
            steps, math.ceil(max_turns / turns_per_part), turns_per_part
        )
        parts = parts.unionByName(
            join_null_safe(split_parts, boundary_states, _PART_KEY, "inner")
        )
    return _apply_repairs(parts)


def summarize_repairs(parts: DataFrame) -> DataFrame:
    """Return one row per repaired conversation: `conv_id`, the `METRIC_COLUMNS`, `audit` and `repaired_sha256`.

    The hash covers the `role:text` lines. Partial SHA-256 hashes can't be merged, so the parts of a long
    conversation are streamed in order through one task, which buffers only the audit (one letter per edit).
    """
    lines = F.array_join(
        F.transform("turns", lambda turn: F.concat_ws(":", turn["role"], turn["text"])),
        "\n",
    )
    is_single_part = (F.col("part") == 0) & F.col("is_last")
    hash_cols = {
        "repaired_sha256": F.when(is_single_part, F.sha2(lines, 256)),
        "lines": F.when(~is_single_part, lines),
    }
    part_summaries = materialize(
        parts.withColumns(hash_cols).select(
            *_PART_KEY, *METRIC_COLUMNS, "audit", *hash_cols
        )
    )
    single_part_df = part_summaries.where(F.col("lines").isNull()).drop("part", "lines")
    arrow_schema = to_arrow_schema(single_part_df.schema)

    def merge_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        summaries = itertools.starmap(
            _merge_part_summaries, itertools.groupby(rows, itemgetter("conv_id"))
        )
        return (
            pa.RecordBatch.from_pylist(list(chunk), arrow_schema)
            for chunk in itertools.batched(summaries, 1024)
        )

    multi_part_df = (
        part_summaries.where(F.col("lines").isNotNull())
        .repartition("conv_id")
        .sortWithinPartitions(*_PART_KEY)
    )
    return single_part_df.unionByName(
        multi_part_df.mapInArrow(merge_parts, single_part_df.schema)
    )


def _merge_part_summaries(conv_id: object, parts: Iterator[dict]) -> dict:
    totals, audits, digest, separator = (
        dict.fromkeys(METRIC_COLUMNS, 0),
        [],
        hashlib.sha256(),
        b"",
    )
    for part in parts:
        totals = {name: total + part[name] for name, total in totals.items()}
        audits.append(part["audit"])
        if part["lines"]:
            digest.update(separator + part["lines"].encode())
            separator = b"\n"
    return {
        "conv_id": conv_id,
        **totals,
        "audit": "".join(audits),
        "repaired_sha256": digest.hexdigest(),
    }


def _build_single_parts(turns: DataFrame) -> DataFrame:
    conversations = (
        turns.withColumn("seen", F.lit(False))
        .groupBy("conv_id")
        .agg(_collect_sorted_turns())
    )
    return _with_faults(conversations).withColumns(
        {
            "part": F.lit(0).cast("long"),
            "is_last": F.lit(True),
            "previous": F.lit(None).cast("struct<turn: long, role: string>"),
            "source": F.lit(START),
            "target": F.lit(DONE),
        }
    )


def _split_into_parts(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Split long conversations into parts, each with the number and role of the `previous` turn."""
    sort_cols = [F.col(name) for name in ("turn", "role", "text", "copy")]
    # `copy` is a tiebreaker that spreads identical rows across range partitions, even when there are many.
    unique_turns = materialize(
        turns.withColumn("copy", F.monotonically_increasing_id())
    )
    numbered_turns = materialize(
        with_running_totals(
            unique_turns, sort_cols, {"place": F.lit(1)}, by=["conv_id"]
        )
    )
    position = F.col("place")
    first_occurrences = numbered_turns.groupBy(
        "conv_id", "role", F.sha2("text", 256)
    ).agg(F.min(position).alias("place"))
    first_occurrences = first_occurrences.select(
        "conv_id", "place", F.lit(False).alias("seen")
    )
    flagged_turns = join_null_safe(
        numbered_turns, first_occurrences, ["conv_id", "place"]
    ).fillna(True, ["seen"])
    parts = flagged_turns.groupBy(
        "conv_id", F.floor((position - 1) / turns_per_part).alias("part")
    ).agg(
        _collect_sorted_turns(), F.bool_or(position == F.col("count")).alias("is_last")
    )
    previous_turns = numbered_turns.where(position % turns_per_part == 0).select(
        "conv_id",
        F.floor(position / turns_per_part).alias("part"),
        F.struct("turn", "role").alias("previous"),
    )
    return _with_faults(join_null_safe(parts, previous_turns, _PART_KEY))


def _collect_sorted_turns() -> Column:
    return F.sort_array(F.collect_list(F.struct("turn", "role", "text", "seen"))).alias(
        "turns"
    )


def _role_initial(role: Column) -> Column:
    """Return the role's initial, or "?" if it is not in the grammar."""
    initial = F.substring(role, 1, 1)
    return F.when(initial.isin("s", "u", "a"), initial).when(role.isNotNull(), "?")


def _with_faults(parts: DataFrame) -> DataFrame:
    """Add the `initials` and `faults` strings, each with one character per element of `turns`."""

    def detect_fault(turn: Column, index: Column) -> Column:
        text = F.rtrim(turn["text"], F.lit(WHITE_SPACE))
        earlier_turns = F.slice("turns", 1, index)
        is_duplicate = F.exists(
            earlier_turns,
            lambda other: (other["role"] == turn["role"])
            & (other["text"] == turn["text"]),
        )
        is_complete = text.endswith(".") | text.endswith("!") | text.endswith("?")
        return (
            F.when(text == "", BLANK)
            .when(turn["seen"] | is_duplicate, DUPLICATE)
            .when(is_complete, SOUND)
            .otherwise(TRUNCATED)
        )

    initials = F.transform("turns", lambda turn: _role_initial(turn["role"]))
    code_arrays = {"initials": initials, "faults": F.transform("turns", detect_fault)}
    return parts.withColumns(
        {name: F.array_join(values, "") for name, values in code_arrays.items()}
    )


def _resolve_boundary_states(
    steps: DataFrame, max_parts: int, group_size: int
) -> DataFrame:
    """Given each part's `step`, return its `source` and `target` states on the conversation's minimum-cost path."""
    if max_parts == 1:
        return steps.select(
            *_PART_KEY, F.lit(START).alias("source"), F.lit(DONE).alias("target")
        )
    sorted_steps = F.sort_array(F.collect_list(F.struct("part", "step")))["step"].alias(
        "steps"
    )
    groups = materialize(
        steps.groupBy("conv_id", F.floor(F.col("part") / group_size).alias("team")).agg(
            sorted_steps
        )
    )
    groups = groups.withColumnRenamed("team", "part")
    group_steps = groups.withColumn(
        "step", _make_arrow_udf(lambda: _compose_group_step, _STEP_SCHEMA)("steps")
    )
    resolved_groups = join_null_safe(
        groups,
        _resolve_boundary_states(
            group_steps, math.ceil(max_parts / group_size), group_size
        ),
        _PART_KEY,
        "inner",
    )
    boundary_states = _make_arrow_udf(
        lambda: _member_boundary_states, "array<struct<source: int, target: int>>"
    )("steps", "source", "target")
    members = resolved_groups.select(
        *_PART_KEY, F.posexplode_outer(boundary_states).alias("member", "ends")
    )
    return members.select(
        "conv_id",
        (F.col("part") * group_size + F.col("member")).alias("part"),
        "ends.*",
    )


def _apply_repairs(parts: DataFrame) -> DataFrame:
    def get_previous_field(index: Column, name: str) -> Column:
        return F.when(index == 0, F.col("previous")[name]).otherwise(
            F.get("turns", index - 1)[name]
        )

    def sum_over_turns(metric_fn: Callable[[Column, Column], Column]) -> Column:
        values = F.array_compact(F.transform("turns", metric_fn))
        return F.aggregate(
            values, F.lit(0).cast("long"), lambda acc, value: acc + value.cast("long")
        )

    def is_illegal_transition(turn: Column, index: Column) -> Column:
        return ~F.concat(
            _role_initial(get_previous_field(index, "role")),
            _role_initial(turn["role"]),
        ).isin("su", "ua", "au")

    def apply_edit(edit: Column) -> Column:
        turn = F.get("turns", edit["place"])
        role = F.coalesce(edit["role"], turn["role"])
        text = F.coalesce(turn["text"], F.lit(""))
        return F.struct(role.alias("role"), text.alias("text"))

    plan = _make_arrow_udf(_make_cached_planner, _PLAN_SCHEMA)(
        "initials", "faults", "is_last", "source", "target"
    )
    fault_codes = {"blank": BLANK, "duplicate": DUPLICATE, "truncated": TRUNCATED}
    output_cols = {
        "turns": F.transform("plan.turns", apply_edit),
        "audit": F.col("plan.audit"),
        "cost": F.col("plan.cost"),
        **{
            name: F.regexp_count("faults", F.lit(code)).cast("long")
            for name, code in fault_codes.items()
        },
    }
    gaps = sum_over_turns(
        lambda turn, index: F.greatest(
            turn["turn"] - get_previous_field(index, "turn") - 1, F.lit(0)
        )
    )
    planned_parts = parts.withColumns(
        {"plan": plan, "gaps": gaps, "illegal": sum_over_turns(is_illegal_transition)}
    )
    return planned_parts.withColumns(output_cols).select(
        *_PART_KEY, "is_last", "turns", "audit", *METRIC_COLUMNS
    )


def _make_arrow_udf(
    row_fn_factory: Callable[[], Callable], return_type: str
) -> Callable[..., Column]:
    """Build an Arrow UDF that applies a row-level function, created once per batch by `row_fn_factory`."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def process_batch(*columns: pa.Array) -> pa.Array:
        return pa.array(
            list(map(row_fn_factory(), *(column.to_pylist() for column in columns))),
            arrow_type,
        )

    return F.arrow_udf(process_batch, spark_type)


def _make_step_builder() -> Callable[[str, str, bool], list[Step]]:
    turn_step = cache(edit_search.turn_step)
    return lambda initials, faults, is_last: [
        *map(turn_step, initials, faults),
        *[edit_search.FINAL_STEP] * is_last,
    ]


def _make_cached_planner() -> Callable:
    """Return a repair planner that caches its results, since many parts share the same roles and faults."""
    build_steps = _make_step_builder()

    @lru_cache(1 << 14)
    def plan_repair(
        initials: str, faults: str, is_last: bool, source: int, target: int
    ) -> tuple:
        cost, audit = edit_search.find_min_cost_path(
            build_steps(initials, faults, is_last), source, target
        )
        return cost, audit, edit_search.apply_edits(audit, initials, source)

    return plan_repair


def _make_cached_step_composer() -> Callable:
    build_steps = _make_step_builder()
    return lru_cache(1 << 14)(
        lambda *part: edit_search.compose_steps(build_steps(*part))
    )


def _steps_to_tuples(steps: list[list[dict]]) -> list[Step]:
    return [[tuple(transition.values()) for transition in step] for step in steps]


def _compose_group_step(steps: list[list[dict]]) -> Step:
    return edit_search.compose_steps(_steps_to_tuples(steps))


def _member_boundary_states(
    steps: list[list[dict]], source: int, target: int
) -> list[tuple[int, int]]:
    return list(
        itertools.pairwise(
            edit_search.trace_path_states(_steps_to_tuples(steps), source, target)
        )
    )
