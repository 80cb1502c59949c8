"""Mix sources to target weights with weighted fair queueing, using only DataFrame operations.

Each source is a shuffled queue of its documents, repeated up to `max_epochs` times. A document's virtual
finish time is (cumulative words in its queue, inclusive) / (the source's target). Sorting by finish time
interleaves the queues so that any contiguous range has the target proportions, and the mix is the prefix
of that order that fits the budget. With whole documents, a source can miss its target by one document.
Splitting the document that crosses the target into two segments avoids this.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylake.llm.totals import with_running_totals
from tallylake.llm.words import WORD_PATTERN
from tallylake.operators.joins import join_null_safe
from tallylake.session import materialize

_DOCUMENT_KEY = ["doc_id", "source", "digest"]


def plan_mix(
    docs: DataFrame,
    weights: DataFrame | Sequence[int] = (1, 2, 3),
    budget_share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
    whole_documents: bool = False,
) -> DataFrame:
    """Return `doc_id`, `source`, `size` in words, `source_size`, the source's `target` and words `taken` per row.

    `weights` is either a DataFrame of `source` and integer `weight` (missing sources get zero weight), or
    a sequence assigned round-robin to the sources in code point order, nulls last. The budget is
    `budget_share` of the total word count. Each target is capped at `max_epochs` times the source's size,
    and the excess is redistributed to the other sources by weight. `slots` lists each occurrence of the
    document in the mix: its `epoch`, its `position` (word offset in the mix) and the number of leading
    `words` used. Unless `whole_documents` is set, each source's last occurrence is truncated at its target.

    A null source is treated as its own source. Null or empty text has size 0 and is never selected. Rows with
    the same id, source and text are scheduled together and get the same result. Ties in finish time are broken
    by id, then source, nulls first. Text length is unbounded, other columns are ignored, and empty input
    gives an empty result.
    """
    plan_df = _build_mix_plan(
        docs, weights, budget_share, max_epochs, seed, whole_documents
    )
    exploded_df = plan_df.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
    words_taken = F.aggregate(
        "slots.words", F.lit(0).cast("long"), lambda acc, x: acc + x
    ).alias("taken")
    return exploded_df.select(
        "doc_id", "source", "size", "source_size", "target", words_taken, "slots"
    )


def mix_documents(
    docs: DataFrame,
    weights: DataFrame | Sequence[int] = (1, 2, 3),
    budget_share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return the whole-document mix described by `plan_mix`, with one row per occurrence and all input columns.

    Adds `epoch` and `position`, replacing any existing columns with those names.
    """
    plan_df = _build_mix_plan(
        docs, weights, budget_share, max_epochs, seed, whole_documents=True
    )
    selected_df = plan_df.filter(F.size("slots") > 0).select(*_DOCUMENT_KEY, "slots")
    keyed_df = docs.select(
        "doc_id",
        "source",
        F.xxhash64("text").alias("digest"),
        F.struct(*docs).alias("row"),
    )
    mixed_df = join_null_safe(keyed_df, selected_df, _DOCUMENT_KEY, "inner").select(
        "row", F.inline("slots")
    )
    passthrough_cols = [
        F.col("row")[name].alias(name)
        for name in docs.columns
        if name.lower() not in ("epoch", "position")
    ]
    return mixed_df.select(*passthrough_cols, "epoch", "position")


def _build_mix_plan(
    docs: DataFrame,
    weights: DataFrame | Sequence[int],
    budget_share: float,
    max_epochs: int,
    seed: int,
    whole_documents: bool,
) -> DataFrame:
    word_count = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "long"
    )
    sized_df = docs.select(
        "doc_id", "source", F.xxhash64("text").alias("digest"), word_count.alias("size")
    )
    deduped_df = materialize(
        sized_df.groupBy(*_DOCUMENT_KEY, "size").agg(F.count("*").alias("copies"))
    )
    total_words = F.col("size") * F.col("copies")
    sources_df = _join_source_weights(
        deduped_df.groupBy("source").agg(F.sum(total_words).alias("source_size")),
        weights,
    )
    budget, targets_df = _compute_source_targets(sources_df, budget_share, max_epochs)

    shuffle_order = [
        F.xxhash64(F.lit(seed), "doc_id", "digest"),
        F.col("doc_id"),
        F.col("digest"),
    ]
    queued_df = with_running_totals(
        deduped_df, shuffle_order, {"queued": total_words}, by=["source"]
    )
    queued_df = materialize(join_null_safe(queued_df, targets_df, ["source"]))
    finish_order = [F.col(name) for name in ("finish", *_DOCUMENT_KEY, "epoch")]
    segment_words = F.col("words") * F.col("copies")
    scheduled_df = with_running_totals(
        _schedule_documents(queued_df, max_epochs, whole_documents),
        finish_order,
        {"served": segment_words},
    )
    scheduled_df = scheduled_df.filter(F.col("served") <= budget)
    slot = F.struct(
        "epoch", (F.col("served") - segment_words).alias("position"), "words"
    )
    slots_df = scheduled_df.groupBy(*_DOCUMENT_KEY).agg(
        F.array_sort(F.collect_list(slot)).alias("slots")
    )
    return join_null_safe(queued_df, slots_df, _DOCUMENT_KEY).withColumn(
        "slots", F.coalesce("slots", F.array())
    )


def _schedule_documents(
    queued_df: DataFrame, max_epochs: int, whole_documents: bool
) -> DataFrame:
    """Return one row per document occurrence (two if split), with its `words` per copy and virtual `finish` time."""
    size = F.col("size")
    copies = F.col("copies")
    target = F.col("target")
    epochs_df = queued_df.filter(target > 0).withColumn(
        "epoch", F.explode(F.sequence(F.lit(0), F.lit(max_epochs - 1)))
    )
    start = F.col("epoch") * F.col("source_size") + F.col("queued") - size * copies
    head_size = (
        size
        if whole_documents
        else F.least(F.greatest(F.floor((target - start) / copies), F.lit(0)), size)
    )
    segments = [
        F.struct(
            words.alias("words"),
            ((start + end_offset * copies) / target).alias("finish"),
        )
        for words, end_offset in ((head_size, head_size), (size - head_size, size))
    ]
    return epochs_df.select(
        *_DOCUMENT_KEY, "epoch", "copies", F.inline(F.array(*segments))
    ).filter(F.col("words") > 0)


def _join_source_weights(
    sources_df: DataFrame, weights: DataFrame | Sequence[int]
) -> DataFrame:
    if isinstance(weights, DataFrame):
        weights_df = weights.groupBy("source").agg(F.max("weight").alias("weight"))
        weighted_df = join_null_safe(sources_df, weights_df, ["source"])
        weight = F.greatest("weight", F.lit(0))
    else:
        weighted_df = with_running_totals(
            sources_df, [F.asc_nulls_last("source")], {"rank": F.lit(1)}
        )
        weight = F.lit(list(weights))[((F.col("rank") - 1) % len(weights)).cast("int")]
    return materialize(
        weighted_df.select("source", "source_size", weight.cast("long").alias("weight"))
    )


def _compute_source_targets(
    sources_df: DataFrame, budget_share: float, max_epochs: int
) -> tuple[float, DataFrame]:
    """Return the word budget and each source's `target`, allocated by water-filling.

    Sources reach capacity in order of size / weight. For each source, assuming that all earlier ones are
    at capacity gives a lower bound on the words per unit of weight. The largest bound is exact.
    """
    weight = F.col("weight")
    capacity = F.col("source_size") * max_epochs
    total_words, total_weight = sources_df.agg(
        F.sum("source_size"), F.sum(weight)
    ).first()
    budget = (total_words or 0) * budget_share
    saturation_order = [F.try_divide(capacity, weight), F.col("source")]
    cumulative_df = with_running_totals(
        sources_df.filter(weight > 0),
        saturation_order,
        {"full": capacity, "spent": weight},
    )
    lower_bound = (budget - F.col("full") + capacity) / (
        (total_weight or 0) - F.col("spent") + weight
    )
    words_per_weight = cumulative_df.agg(F.max(lower_bound)).first()[0] or 0.0
    return budget, sources_df.select(
        "source",
        "source_size",
        F.least(capacity, weight * words_per_weight).alias("target"),
    )
