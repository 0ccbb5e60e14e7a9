import itertools
import random

import numpy as np
import pytest
import xxhash

from tastemap.llm.queries import simhash_groups
from tastemap.llm.simhash import (
    build_covering_masks,
    drop_near_duplicates,
    find_spanning_links,
)
from tests.helpers import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    lower,
    generate_text,
    words,
    write_tables,
)


def reference_fingerprint(text: str | None) -> int:
    tokens = words(lower(text))
    shingles = [
        " ".join(tokens[start : start + 4])
        for start in range(max(len(tokens) - 3, 1))
        if tokens
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges) -> dict[int, frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            components |= dict.fromkeys(
                components[a] | components[b], components[a] | components[b]
            )
    return components


def brute_force_groups(fingerprints) -> dict[int, frozenset]:
    pairs = itertools.combinations(set(fingerprints), 2)
    return find_connected_components(
        fingerprints, ((a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= 4)
    )


def expected_rows(documents: list[tuple]) -> list[tuple]:
    rows = [(doc_id, reference_fingerprint(text)) for doc_id, text in documents]
    groups = brute_force_groups([fingerprint for _, fingerprint in rows])
    rows_with_id = [
        (doc_id, fingerprint) for doc_id, fingerprint in rows if doc_id is not None
    ]
    return [
        (
            doc_id,
            f"{fingerprint:016x}",
            min(
                (i for i, other in rows_with_id if other in groups[fingerprint]),
                default=None,
            ),
        )
        for doc_id, fingerprint in rows
    ]


@pytest.mark.parametrize("depth", [0, 1, 2])
def test_every_four_bit_difference_has_a_disjoint_mask(depth):
    fixed_mask = 0
    for _ in range(depth):
        fixed_mask = build_covering_masks(4, fixed_mask)[7]
    masks = np.array(build_covering_masks(4, fixed_mask)).view(np.uint64)
    free_bits = [1 << bit for bit in range(64) if not fixed_mask >> bit & 1]
    differences = np.fromiter(map(sum, itertools.combinations(free_bits, 4)), np.uint64)
    assert np.any([differences & mask == 0 for mask in masks], axis=0).all()
    assert np.bitwise_count(masks).min() >= 64 - len(free_bits) + len(free_bits) // 3


def test_components_match_brute_force_for_oversized_buckets(spark):
    rng = random.Random(3)
    centers = [rng.getrandbits(64) for _ in range(3)]
    neighbors = {
        center ^ sum(1 << bit for bit in rng.sample(range(40, 64), 5))
        for center in centers
        for _ in range(150)
    }
    chain = {centers[0] ^ (2**length - 1) for length in range(0, 65, 4)}
    values = np.array(list(neighbors | chain), np.uint64).view(np.int64).tolist()
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in values * 2], "fingerprint bigint"
    )
    expected = brute_force_groups(values)
    assert 3 < len(set(expected.values())) < len(values) / 2
    assert (
        find_connected_components(
            values, find_spanning_links(fingerprints_df, bucket_size=16).collect()
        )
        == expected
    )


def test_groups_match_brute_force(spark, tmp_path):
    tokens = words(generate_text(77, 2_400))
    documents = EDGE_CASE_DOCUMENTS + [
        (300 + step, " ".join(tokens[10 * step : 2_000 + 10 * step]))
        for step in range(40)
    ]
    expected = expected_rows(documents)
    first, last = expected[-40], expected[-1]
    assert (
        first[2] == last[2] and (int(first[1], 16) ^ int(last[1], 16)).bit_count() > 4
    )
    assert_same_rows(
        simhash_groups(spark, write_tables(tmp_path, documents=documents)), expected
    )


def test_deduplication_keeps_one_row_per_group(odd_documents, tight_limits):
    deduplicated_df = drop_near_duplicates(odd_documents)
    assert deduplicated_df.columns == odd_documents.columns
    # Two unrelated texts share doc_id 102, so it is the ID of two groups.
    group_ids = [
        *{group_id for _, _, group_id in expected_rows(EDGE_CASE_DOCUMENTS)},
        102,
    ]
    assert_same_rows(
        deduplicated_df.select("doc_id", "fingerprint"),
        [(group_id, "extra") for group_id in group_ids],
    )
