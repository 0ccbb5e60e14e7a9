"""Near-duplicate detection using SimHash (Charikar, 2002) and covering LSH (Pagh, 2016).

Each hash table buckets fingerprints by the bits of one mask. For any set of at most ``radius`` bit positions, at
least one mask excludes them all. Two fingerprints within the Hamming radius are therefore guaranteed to share a
bucket, so the search has no false negatives.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemap.llm.text import (
    HASH_SEED,
    Words,
    lengths_to_offsets,
    make_text_udf,
    unique_column_name,
    to_utf8_buffers,
)
from tastemap.operators.graphs import connected_components
from tastemap.operators.skew import skew_aware_join
from tastemap.sources.scratch import materialize

SHINGLE_WORDS = 4
HAMMING_RADIUS = 4
BUCKET_SIZE = 2_048

# The number of hash tables doubles each time the radius increases by one.
MAX_HAMMING_RADIUS = 7


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash fingerprint of ``text`` as a bigint.

    A bit is set if it is set in the XXH64 hash of more than half the shingles; a tie gives 0. Words are split on
    ASCII whitespace, with A-Z lowercased. Text with fewer than ``shingle_words`` words forms a single shingle.
    Text that is null or has no words gets fingerprint 0.
    """
    return make_text_udf(partial(_compute_fingerprints, shingle_words), "bigint")(text)


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = HAMMING_RADIUS,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each row of ``documents`` (doc_id, text).

    ``component_id`` is the smallest ``doc_id`` in the row's connected component, where edges link fingerprints
    within Hamming distance ``radius``. Duplicate rows are preserved. Rows with a null ``doc_id`` are linked as
    usual, and ``component_id`` is null only if every ID in the component is null. Other columns are ignored.
    """
    components_df = _assign_components(
        documents.select(
            "doc_id", fingerprint("text", shingle_words).alias("fingerprint")
        ),
        radius,
    )
    component_ids_df = materialize(
        components_df.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    )
    return skew_aware_join(components_df, component_ids_df, ["component"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = HAMMING_RADIUS,
) -> DataFrame:
    """Deduplicate ``documents`` to exactly one row per group from ``find_near_duplicate_groups``.

    The retained row has the smallest ``doc_id`` in its group and keeps all its columns.
    """
    key_col = unique_column_name(documents, "identity")
    row_key = F.concat_ws(
        ":", F.col("doc_id").cast("string"), F.hex(F.xxhash64("text"))
    )
    fingerprints_df = documents.select(
        "doc_id",
        row_key.alias(key_col),
        fingerprint("text", shingle_words).alias("fingerprint"),
    )
    canonical_row = F.min(
        F.struct(F.isnull("doc_id").alias("is_unnamed"), "doc_id", key_col)
    )
    canonical_keys_df = (
        _assign_components(fingerprints_df, radius)
        .groupBy("component")
        .agg(canonical_row[key_col].alias(key_col))
    )
    distinct_df = documents.withColumn(key_col, row_key).dropDuplicates([key_col])
    return distinct_df.join(canonical_keys_df, key_col, "left_semi").drop(key_col)


def build_covering_masks(radius: int, base_mask: int = 0) -> list[int]:
    """Build signed 64-bit masks extending ``base_mask`` so that, for any ``radius`` free bits, some mask excludes them all.

    Each free bit is assigned a code of ``radius + 1`` bits. Every nonzero vector of that length defines a mask: the
    bits whose code has an odd dot product with it. ``radius`` codes cannot span the space over GF(2), so some vector
    is orthogonal to all of them.
    """
    # Assign odd-weight codes first so that each mask gets about half of the free bits, even when few remain.
    codes = sorted(
        range(1, 2 << radius),
        key=lambda code: (code.bit_count() % 2 == 0, code.bit_count()),
    )
    free_bits = [
        bit for bit in (*(1 << i for i in range(63)), -1 << 63) if not base_mask & bit
    ]
    return [
        base_mask
        + sum(
            bit
            for i, bit in enumerate(free_bits)
            if (codes[i % len(codes)] & vector).bit_count() % 2
        )
        for vector in codes
    ]


def find_spanning_links(
    fingerprints: DataFrame,
    radius: int = HAMMING_RADIUS,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Return ``fingerprint`` edges (``a``, ``b``) that give the same connected components as all pairs within ``radius``.

    Members of a bucket differ only outside its mask, so buckets larger than ``bucket_size`` are split with new
    covering masks over those bits. Splitting loses no pairs and halves the free bits, so it ends after a few levels.
    """
    if not 0 <= radius <= MAX_HAMMING_RADIUS or bucket_size < 2**radius:
        raise ValueError(
            f"The radius must be from 0 to {MAX_HAMMING_RADIUS}, and the bucket size at least 2 ** radius"
        )
    bucket_keys = ["mask", "key"]
    pending_df, masks, bucket_dfs = (
        fingerprints.select("fingerprint", F.lit(0).cast("bigint").alias("mask")),
        [0],
        [],
    )
    while masks:
        mask_pairs = [
            (mask, extended_mask)
            for mask in masks
            for extended_mask in build_covering_masks(radius, mask)
        ]
        mask_pairs = fingerprints.sparkSession.createDataFrame(
            pa.table(list(zip(*mask_pairs)), ["mask", "extended"])
        )
        entries_df = materialize(pending_df.distinct()).join(
            F.broadcast(mask_pairs), "mask"
        )
        entries_df = entries_df.selectExpr(
            "fingerprint", "extended AS mask", "fingerprint & extended AS key"
        )
        entries_df = entries_df.distinct() if bucket_dfs else entries_df
        collisions_df = entries_df.groupBy(bucket_keys).count().where("count > 1")
        collisions_df = materialize(
            collisions_df.select(
                *bucket_keys, (F.col("count") > bucket_size).alias("crowded")
            )
        )
        entries_df = skew_aware_join(entries_df, collisions_df, bucket_keys)
        bucket_dfs.append(
            entries_df.where("NOT crowded")
            .groupBy(bucket_keys)
            .agg(F.collect_list("fingerprint").alias("members"))
        )
        pending_df = entries_df.where("crowded").select("fingerprint", "mask")
        masks = [
            row.mask
            for row in collisions_df.where("crowded")
            .select("mask")
            .distinct()
            .collect()
        ]
    buckets_df = reduce(DataFrame.unionByName, bucket_dfs).select("members")
    return buckets_df.mapInArrow(
        partial(_link_buckets, radius), "a bigint, b bigint"
    ).distinct()


def _assign_components(df: DataFrame, radius: int) -> DataFrame:
    """Add ``component``, the smallest fingerprint in each row's group. Duplicate fingerprints are searched only once."""
    df = materialize(df)
    edges_df = materialize(find_spanning_links(df, radius))
    vertices_df = edges_df.selectExpr("stack(2, a, b) AS id").distinct()
    components_df = materialize(
        connected_components(vertices_df, edges_df).selectExpr(
            "id AS fingerprint", "component"
        )
    )
    joined_df = skew_aware_join(df, components_df, ["fingerprint"], "left")
    return materialize(
        joined_df.withColumn("component", F.coalesce("component", "fingerprint"))
    )


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    words = Words(pc.ascii_lower(texts))
    word_bytes, offsets = to_utf8_buffers(words.strings())
    normalized = np.insert(word_bytes, offsets[1:], ord(" ")).tobytes()
    offsets = offsets + np.arange(len(offsets))
    nonempty_rows = np.flatnonzero(words.counts)
    shingle_counts = np.maximum(words.counts[nonempty_rows] - shingle_words + 1, 1)
    shingle_offsets = lengths_to_offsets(shingle_counts)[:-1]
    shingle_starts = np.arange(shingle_counts.sum()) + np.repeat(
        words.firsts[nonempty_rows] - shingle_offsets, shingle_counts
    )
    shingle_ends = np.minimum(
        shingle_starts + shingle_words,
        np.repeat(words.firsts[nonempty_rows + 1], shingle_counts),
    )
    byte_spans = zip(
        memoryview(offsets[shingle_starts]), memoryview(offsets[shingle_ends] - 1)
    )
    hashes = np.fromiter(
        (
            xxhash.xxh64_intdigest(normalized[start:end], HASH_SEED)
            for start, end in byte_spans
        ),
        np.uint64,
    )
    fingerprints = np.zeros(len(texts), np.int64)
    for bit in range(64):
        votes = np.add.reduceat(hashes.view(np.int64) >> bit & 1, shingle_offsets)
        fingerprints[nonempty_rows] |= (2 * votes > shingle_counts).astype(
            np.int64
        ) << bit
    return pa.array(fingerprints)


def _link_buckets(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        edges = {
            edge
            for bucket in batch["members"]
            for edge in _build_star_links(bucket.values.to_numpy(), radius)
        }
        yield pa.record_batch(
            list(np.array(list(edges), np.int64).reshape(-1, 2).T), ["a", "b"]
        )


def _build_star_links(members: np.ndarray, radius: int) -> Iterator[tuple[int, int]]:
    """Link each member to the smallest in its component using breadth-first search, yielding fewer edges than members."""
    unvisited = np.sort(members)
    while len(unvisited) > 1:
        root, frontier, unvisited = int(unvisited[0]), unvisited[:1], unvisited[1:]
        while len(frontier) and len(unvisited):
            within_radius = (
                np.bitwise_count((frontier[:, None] ^ unvisited).view(np.uint64))
                <= radius
            ).any(axis=0)
            frontier, unvisited = unvisited[within_radius], unvisited[~within_radius]
            yield from ((root, member) for member in frontier.tolist())
