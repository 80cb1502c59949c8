import itertools
import random
from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F

from tallylake.llm.simhash import (
    find_near_duplicate_pairs,
    covering_masks,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tallylake.session import create_small_df
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text, words


def fingerprint(text):
    tokens = words(text)
    shingles = (
        [" ".join(tokens[i : i + 3]) for i in range(max(len(tokens) - 2, 1))]
        if tokens
        else []
    )
    bits = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * column.count("1") > len(bits)] for column in zip(*bits)),
        2,
    )


@pytest.mark.parametrize("radius", [1, 2, 3])
def test_masks_cover_all_bit_flips_within_hamming_radius(radius):
    masks = covering_masks(radius)
    assert len(masks) == 2 ** (radius + 1) - 1
    for bits in itertools.combinations(range(64), radius):
        assert any(not mask & sum(1 << bit for bit in bits) for mask in masks)


def test_finds_all_pairs_in_oversized_buckets(spark):
    rng = random.Random(0)
    fingerprints = {
        sum(1 << bit for bit in rng.sample(range(0, 63, 3), rng.randint(0, 4))) - 2**63
        for _ in range(400)
    }
    pairs_df = find_near_duplicate_pairs(
        create_small_df(spark, [(bits,) for bits in fingerprints], "fingerprint long"),
        2,
        max_bucket=12,
    )
    expected = {
        (a, b)
        for a, b in itertools.combinations(sorted(fingerprints), 2)
        if (a ^ b).bit_count() <= 2
    }
    assert set(map(tuple, pairs_df.collect())) == expected


def test_groups_match_brute_force(spark):
    rng, rows = random.Random(0), list(EDGE_CASE_ROWS)
    for group in range(6):
        tokens = generate_text(group, 400).split()
        for _ in range(25):
            tokens[rng.randrange(400)] = "Edited"
            rows.append((rng.randrange(-4000, 4000), "\n".join(tokens)))
    rows += [(1, "two words"), (2, "TWO \t words"), (3, "a b c d")]
    fingerprints = [fingerprint(text) for _, text in rows]
    groups = []
    for bits in set(fingerprints):
        neighbor_groups = [
            group
            for group in groups
            if any((bits ^ other).bit_count() <= 2 for other in group)
        ]
        groups = [group for group in groups if group not in neighbor_groups] + [
            {bits}.union(*neighbor_groups)
        ]
    min_doc_ids = {}
    for group in groups:
        ids = [
            doc_id
            for (doc_id, _), bits in zip(rows, fingerprints)
            if bits in group and doc_id is not None
        ]
        min_doc_ids |= dict.fromkeys(group, min(ids, default=None))
    assert max(map(len, groups)) > 5
    docs = documents(spark, rows).withColumns(
        {"fingerprint": F.lit("mine"), "digest": F.lit(1)}
    )
    expected = Counter(
        (doc_id, f"{bits:016x}", min_doc_ids[bits])
        for (doc_id, _), bits in zip(rows, fingerprints)
    )
    assert Counter(map(tuple, find_near_duplicate_groups(docs).collect())) == expected
    deduplicated = drop_near_duplicates(docs).collect()
    assert len(deduplicated) == len(groups) and all(
        row.doc_id == min_doc_ids[fingerprint(row.text)] for row in deduplicated
    )
    assert {(row.fingerprint, row.digest) for row in deduplicated} == {("mine", 1)}


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(documents(spark, [])).count() == 0
