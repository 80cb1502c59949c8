"""Near-duplicate detection with SimHash and covering locality-sensitive hashing (Pagh, 2016).

Each bit position gets a non-zero label of `radius + 1` bits, and each non-zero vector of that
length defines a mask: the positions whose label has an odd dot product with it. Any `radius` labels are
orthogonal to some such vector, so two fingerprints within the Hamming radius match under at least one mask.
"""

import json
from functools import partial, reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylake.llm.tasks import make_text_udf
from tallylake.llm.words import SPACE, split_words, expand_group_indices
from tallylake.operators.graphs import connected_components
from tallylake.operators.joins import join_skewed
from tallylake.session import materialize

_SEED = 42
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """Return each row's `doc_id`, hex `fingerprint` and `component_id` (the minimum id in its group).

    A fingerprint bit is set if it is set in more than half of the XXH64 hashes of the text's lowercased
    shingles. A text shorter than a shingle counts as one shingle, and a text that is null or has no words
    has fingerprint zero. Groups are connected components of fingerprints that differ in at most `radius` bits.

    Rows with null or duplicate ids are grouped like any others; a group with only null ids has a null
    `component_id`. Texts may be of any length, other columns are ignored, and empty input produces empty output.
    """
    return _assign_duplicate_groups(docs, shingle_words, radius).select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, with all its columns: the one with the lowest id, nulls last."""
    id_cols = [
        F.col("doc_id").isNull().alias("no_id"),
        F.coalesce("doc_id", F.lit(0)).alias("id"),
    ]
    groups = _assign_duplicate_groups(docs, shingle_words, radius).groupBy("leader")
    keys_to_keep = groups.agg(
        F.min(F.struct(*id_cols, "digest")).alias("keeper")
    ).select("keeper.*")
    keyed_docs = docs.select(
        *id_cols, F.xxhash64("text").alias("digest"), F.struct(*docs).alias("row")
    )
    # Deduplicate and join on the same keys so that the texts are shuffled only once.
    return (
        keyed_docs.dropDuplicates(keys_to_keep.columns)
        .join(keys_to_keep, keys_to_keep.columns, "left_semi")
        .select("row.*")
    )


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, radius: int
) -> DataFrame:
    simhash_udf = make_text_udf(
        partial(_compute_fingerprints, shingle_words=shingle_words), "bits long"
    )
    fingerprints = materialize(
        docs.select(
            "doc_id",
            F.xxhash64("text").alias("digest"),
            simhash_udf("text")["bits"].alias("fingerprint"),
        )
    )
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("least_id"))
    )
    components = connected_components(
        find_near_duplicate_pairs(distinct, radius)
    ).withColumnRenamed("node", "fingerprint")
    labelled = distinct.join(components, "fingerprint", "left").withColumn(
        "leader", F.coalesce("leader", "fingerprint")
    )
    groups = join_skewed(
        labelled,
        labelled.groupBy("leader").agg(F.min("least_id").alias("component_id")),
        ["leader"],
    )
    return fingerprints.join(groups.drop("least_id"), "fingerprint")


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> dict:
    words = split_words(texts)
    in_word = words.folded != SPACE
    normalized = words.folded[in_word | np.roll(in_word, 1)].tobytes()
    lengths = words.ends - words.starts
    ends = np.cumsum(lengths + 1) - 1
    n_shingles = np.where(
        words.counts > 0, np.maximum(words.counts - shingle_words + 1, 1), 0
    )
    text_idx, offset = expand_group_indices(n_shingles)
    first_word = words.bounds[text_idx] + offset
    last_word = np.minimum(first_word + shingle_words, words.bounds[text_idx + 1]) - 1
    shingles = map(
        normalized.__getitem__,
        map(slice, (ends - lengths)[first_word].tolist(), ends[last_word].tolist()),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8", len(first_word)
    )
    bit_counts = [
        np.bincount(text_idx * 256 + byte, minlength=len(texts) * 256).reshape(-1, 256)
        @ _BYTE_TO_BITS
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    return {
        "bits": np.packbits(
            2 * np.hstack(bit_counts) > n_shingles[:, None], axis=1, bitorder="little"
        ).view("<i8")[:, 0]
    }


def covering_masks(radius: int, fixed_bits: int = 0) -> list[int]:
    """Return masks extending `fixed_bits`. Values within `radius` that match on those bits match under some mask."""
    free_bits = [bit for bit in range(64) if not fixed_bits >> bit & 1]
    vectors = range(1, 2 ** (radius + 1))
    # Assign unit vectors first so that every mask gains a bit even when few free bits remain.
    labels = sorted(vectors, key=int.bit_count)
    masks = {
        fixed_bits
        | sum(
            1 << bit
            for i, bit in enumerate(free_bits)
            if (labels[i % len(labels)] & vector).bit_count() % 2
        )
        for vector in vectors
    }
    return sorted(masks)


def find_near_duplicate_pairs(
    fingerprints: DataFrame, radius: int, max_bucket: int = 128
) -> DataFrame:
    """Return all pairs `left` < `right` of the distinct `fingerprint` values within `radius`. Pairs may repeat.

    Only buckets with at most `max_bucket` members are compared pairwise. Larger buckets are split
    recursively on the bits outside their mask until they are small enough, so skew never loses a pair.
    """
    if max_bucket < 2**radius:
        raise ValueError("max_bucket must be at least 2 ** radius")
    bucket_keys = ["mask", "key"]
    pending, masks, pair_dfs = (
        fingerprints.select(F.lit(0).cast("long").alias("mask"), "fingerprint"),
        [0],
        [],
    )
    while masks:
        refinements = {
            mask: [
                _to_signed_int64(child)
                for child in covering_masks(radius, mask % 2**64)
            ]
            for mask in masks
        }
        child_masks = F.from_json(
            F.lit(json.dumps(refinements)), "map<string, array<long>>"
        )[F.col("mask").cast("string")]
        bucketed = pending.select(F.explode(child_masks).alias("mask"), "fingerprint")
        bucketed = bucketed.withColumn(
            "key", F.col("fingerprint").bitwiseAND(F.col("mask"))
        )
        bucket_sizes = bucketed.groupBy(*bucket_keys).count().filter(F.col("count") > 1)
        collisions = materialize(
            join_skewed(bucketed, bucket_sizes, bucket_keys, "inner")
        )
        small_buckets = collisions.filter(F.col("count") <= max_bucket).groupBy(
            *bucket_keys
        )
        members = small_buckets.agg(F.collect_list("fingerprint").alias("members"))
        pair_dfs.append(_pairs_within_radius(members, radius))
        pending = (
            collisions.filter(F.col("count") > max_bucket)
            .select("mask", "fingerprint")
            .distinct()
        )
        masks = [row.mask for row in pending.select("mask").distinct().collect()]
    return reduce(DataFrame.union, pair_dfs)


def _pairs_within_radius(buckets: DataFrame, radius: int) -> DataFrame:
    left = F.col("left")
    matches = F.filter(
        "members",
        lambda right: (right > left) & (F.bit_count(right.bitwiseXOR(left)) <= radius),
    )
    return buckets.select(F.explode("members").alias("left"), "members").select(
        "left", F.explode(matches).alias("right")
    )


def _to_signed_int64(bits: int) -> int:
    return bits - (bits >> 63 << 64)
