"""Convert raw documents to token ids for training: filter, deduplicate, decontaminate, redact and encode.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory with the ``labels`` and ``benchmark``
tables. Every stage except the last preserves the columns of ``docs``. Null and empty texts are treated as documents
with no words, so deduplication keeps one of them, as it does for duplicate rows. Empty input yields an empty result.
"""

from contextlib import ExitStack

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemap.llm.decontamination import remove_passages
from tastemap.llm.queries import (
    TOXICITY_THRESHOLD,
    encode_documents,
    table,
    load_training_labels,
)
from tastemap.llm.secret_scan import scan_secrets
from tastemap.llm.simhash import drop_near_duplicates
from tastemap.llm.toxicity import fit_toxicity_model
from tastemap.sources.scratch import adopt_scratch_folders, materialize, scratch_scope

# Above this fraction of words in benchmark passages, a document counts as a copy of the benchmark, not a quotation.
MAX_BENCHMARK_SHARE = 0.5


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop all documents it classifies as toxic."""
    scored_df = fit_toxicity_model(
        docs, load_training_labels(spark, sf_dir, "toxic")
    ).apply(_pack_documents(docs))
    return _unpack_documents(scored_df.where(F.col("score") < TOXICITY_THRESHOLD))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each group of near duplicates."""
    return drop_near_duplicates(docs)


def remove_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove benchmark passages until none remain, and drop documents that are mostly benchmark text."""
    cleaned_df = remove_passages(
        _pack_documents(docs), table(spark, sf_dir, "benchmark"), MAX_BENCHMARK_SHARE
    )
    return _unpack_documents(cleaned_df, is_changed=F.col("n_cut") > 0)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask all detected secrets without dropping any documents."""
    return _unpack_documents(
        scan_secrets(_pack_documents(docs)),
        "redacted_text",
        is_changed=F.size("secrets") > 0,
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids and whether they decode back to the original text."""
    return encode_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", remove_benchmark_passages),
    ("secret_scans", redact_secrets),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, materializing each result as Parquet in the shared scratch directory.

    Once a result is materialized, the stage's intermediate tables and the previous result are deleted, so that
    copies of the corpus don't accumulate.
    """
    docs = table(spark, sf_dir, "documents")
    output_scope = ExitStack()
    for _, stage in STAGES:
        with output_scope, scratch_scope():
            result_df = stage(spark, docs, sf_dir)
            with scratch_scope() as scope:
                docs, output_scope = materialize(result_df), scope.pop_all()
    adopt_scratch_folders(output_scope)
    return docs


def _pack_documents(docs: DataFrame) -> DataFrame:
    """Select id and text, nesting the rest of the row in a struct to avoid collisions with columns operators add."""
    return docs.select(
        "doc_id", "text", F.struct("*").withField("text", F.lit("")).alias("document")
    )


def _unpack_documents(
    packed_df: DataFrame, text_col: str = "text", is_changed: Column | None = None
) -> DataFrame:
    """Restore the original columns with text from ``text_col``, recomputing ``n_chars`` where ``is_changed``."""
    document = F.col("document").withField("text", F.col(text_col))
    if (
        is_changed is not None
        and "n_chars" in packed_df.schema["document"].dataType.names
    ):
        length = F.when(is_changed, F.length(text_col)).otherwise(
            F.col("document.n_chars")
        )
        document = document.withField("n_chars", length)
    return packed_df.select(document.alias("document")).select("document.*")
