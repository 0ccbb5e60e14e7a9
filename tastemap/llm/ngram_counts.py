"""Compute corpus-wide counts of the n-grams ending at each token, without collecting or broadcasting a count table.

Texts are stored in blocks. Each block sends its distinct n-grams and their local counts to the owning shards; each
shard sums the counts and responds in request order. N-grams are pre-aggregated within each block, so frequent words
and duplicate texts do not create hot keys. N-grams are keyed by 64-bit hashes: with a trillion distinct n-grams,
about one in twenty million collides with another and shares its count.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemap.kernels.arrays import flatten
from tastemap.llm.text import Words, hash_words, lengths_to_offsets, slice_by_bytes
from tastemap.sources.scratch import materialize

# Corpus splits. KEPT and DELETED together form the training set.
KEPT, DELETED, UNCOUNTED = range(3)

_SHARD_TOKENS = 2_000_000
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_BLOCK_SCHEMA = "part int, doc_ids array<bigint>, lengths array<bigint>, size bigint, words binary, tokens binary"
_REQUEST_SCHEMA = (
    "shard bigint, block bigint, part int, grams array<bigint>, counts array<int>"
)
_RESPONSE_SCHEMA = "shard bigint, block bigint, part int, training array<bigint>, kept array<bigint>, known bigint"


class CorpusTotals(NamedTuple):
    texts: int
    tokens: int


class CountedBlock(NamedTuple):
    """Concatenated texts. ``counts[n - 1][i]`` is the corpus count of the n-gram ending at token ``i``."""

    part: int
    doc_ids: pa.Array
    lengths: np.ndarray
    counts: list[np.ndarray]


class CountedCorpus:
    """Counts the n-grams in ``texts_df`` (doc_id, text, part) up to ``order``.

    Texts are split on ASCII whitespace with A-Z lowercased, and each gets one end-of-text token.
    """

    def __init__(self, texts_df: DataFrame, order: int, block_bytes: int):
        self.order = order
        blocks_df = texts_df.mapInArrow(
            partial(_split_into_blocks, block_bytes), _BLOCK_SCHEMA
        )
        self._blocks = materialize(
            blocks_df.withColumn("block", F.monotonically_increasing_id())
        )
        part_totals = (
            self._blocks.groupBy("part")
            .agg(F.sum(F.size("lengths")), F.sum("size"))
            .collect()
        )
        self.kept, self.training, corpus_totals = (
            CorpusTotals(
                *(
                    sum(row[column] for row in part_totals if row.part <= max_part)
                    for column in (1, 2)
                )
            )
            for max_part in (KEPT, DELETED, UNCOUNTED)
        )
        num_partitions = int(
            texts_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        shards = max(
            2 * num_partitions, math.ceil(corpus_totals.tokens / _SHARD_TOKENS)
        )
        response_dfs = [self._exchange(n, shards) for n in range(1, order + 1)]
        self.vocabulary = response_dfs[0].agg(F.sum("known")).first()[0] or 0
        self._replies = reduce(DataFrame.unionByName, response_dfs)

    def map_all(
        self, func: Callable[[CountedBlock], pa.Table], schema: str
    ) -> DataFrame:
        """Apply ``func`` to every block, using counts from the full training set."""
        return _map_blocks(
            self._blocks, self._replies, "training", self.order, func, schema
        )

    def map_deleted(
        self, func: Callable[[CountedBlock], pa.Table], schema: str
    ) -> DataFrame:
        """Apply ``func`` to the blocks in the DELETED split, using counts from the KEPT split."""
        blocks_df, responses_df = (
            df.where(F.col("part") == DELETED) for df in (self._blocks, self._replies)
        )
        return _map_blocks(blocks_df, responses_df, "kept", self.order, func, schema)

    def _exchange(self, n: int, shards: int) -> DataFrame:
        """Materialize the responses for one n-gram order, then clean up the much larger request shuffle files."""
        requests = self._blocks.drop("doc_ids").mapInArrow(
            partial(_build_count_requests, n, shards), _REQUEST_SCHEMA
        )
        conf = requests.sparkSession.conf
        previous_cleanup = conf.get(_SHUFFLE_CLEANUP)
        conf.set(_SHUFFLE_CLEANUP, True)
        try:
            return materialize(
                requests.groupBy("shard")
                .applyInArrow(_build_count_responses, _RESPONSE_SCHEMA)
                .withColumn("n", F.lit(n))
            )
        finally:
            conf.set(_SHUFFLE_CLEANUP, previous_cleanup)


def _split_into_blocks(
    block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in batch["part"].unique():
            rows = batch.filter(pc.equal(batch["part"], part))
            for block_slice in slice_by_bytes(rows["text"], block_bytes):
                words = Words(pc.ascii_lower(rows["text"][block_slice]))
                tokens, vocabulary = words.tokens()
                yield pa.record_batch(
                    {
                        "part": pa.repeat(part, 1),
                        "doc_ids": pa.ListArray.from_arrays(
                            [0, len(words.counts)], rows["doc_id"][block_slice]
                        ),
                        "lengths": [words.counts + 1],
                        "size": [len(tokens)],
                        "words": [hash_words(vocabulary).tobytes()],
                        # Byte-shuffle the tokens so the small ids of frequent words compress well.
                        "tokens": [
                            zstandard.compress(
                                tokens.view(np.uint8).reshape(-1, 4).T.tobytes(), 1
                            )
                        ],
                    }
                )


def _hash_ngrams(block: pa.RecordBatch | pa.Table, n: int) -> np.ndarray:
    """Hash the n-gram ending at each token of a block. N-grams never cross text boundaries."""
    byte_planes = np.frombuffer(
        zstandard.decompress(block["tokens"][0].as_py()), np.uint8
    ).reshape(4, -1)
    hashes = word_hashes = np.frombuffer(block["words"][0].as_py(), np.uint64)[
        byte_planes.T.ravel().view(np.int32)
    ]
    text_starts = lengths_to_offsets(block["lengths"][0].values.to_numpy())[:-1]
    for _ in range(n - 1):
        context = np.roll(hashes, 1)
        context[text_starts] = 1
        context *= np.uint64(0x9E3779B97F4A7C15)
        hashes = (context ^ (context >> np.uint64(29))) + word_hashes
    return hashes


def _build_count_requests(
    n: int, shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in (
        batch.slice(row, 1) for batch in batches for row in range(len(batch))
    ):
        hashes, counts = np.unique(_hash_ngrams(block, n), return_counts=True)
        shard_ids, sizes = np.unique(
            hashes // np.uint64(2**64 // shards + 1), return_counts=True
        )
        yield pa.record_batch(
            {
                "shard": shard_ids.view(np.int64),
                "block": pa.repeat(block["block"][0], len(shard_ids)),
                "part": pa.repeat(block["part"][0], len(shard_ids)),
                "grams": pa.ListArray.from_arrays(
                    lengths_to_offsets(sizes), hashes.view(np.int64)
                ),
                "counts": pa.ListArray.from_arrays(
                    lengths_to_offsets(sizes), counts.astype(np.int32)
                ),
            }
        )


def _build_count_responses(requests: pa.Table) -> pa.Table:
    """Sum counts over one shard's requests. The first row's ``known`` is the shard's distinct training n-gram count."""
    row_indices, counts = flatten(requests["counts"])
    ngrams = (
        pc.list_flatten(requests["grams"])
        .combine_chunks()
        .dictionary_encode()
        .indices.to_numpy()
    )
    request_parts = requests["part"].to_numpy()
    sizes = np.bincount(row_indices)
    ngram_parts = request_parts[row_indices]
    kept_counts, training_counts = (
        np.bincount(ngrams, counts * (ngram_parts <= max_part)).astype(np.int64)
        for max_part in (KEPT, DELETED)
    )
    return pa.table(
        {name: requests[name] for name in ("shard", "block", "part")}
        | {
            "training": pa.ListArray.from_arrays(
                lengths_to_offsets(sizes), training_counts[ngrams]
            ),
            "kept": pa.ListArray.from_arrays(
                lengths_to_offsets(sizes * (request_parts == DELETED)),
                kept_counts[ngrams[ngram_parts == DELETED]],
            ),
            "known": np.count_nonzero(training_counts) * (np.arange(len(sizes)) == 0),
        }
    )


def _map_blocks(
    blocks_df: DataFrame,
    responses_df: DataFrame,
    count_col: str,
    order: int,
    func: Callable,
    schema: str,
) -> DataFrame:
    def apply_to_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        counts = []
        for n in range(1, order + 1):
            counts_by_hash = pc.list_flatten(
                responses.filter(pc.field("n") == n).sort_by("shard")[count_col]
            ).to_numpy()
            counts.append(
                counts_by_hash[
                    np.unique(_hash_ngrams(block, n), return_inverse=True)[1]
                ]
            )
        lengths = block["lengths"][0].values.to_numpy()
        return func(
            CountedBlock(
                block["part"][0].as_py(), block["doc_ids"][0].values, lengths, counts
            )
        )

    grouped_responses = responses_df.select("block", "n", "shard", count_col).groupBy(
        "block"
    )
    return (
        blocks_df.groupBy("block")
        .cogroup(grouped_responses)
        .applyInArrow(apply_to_block, schema)
    )
