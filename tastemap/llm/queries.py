"""Corpus processing jobs. Each reads from a directory of Parquet tables named ``<table>.parquet``.

The tables are ``documents`` (doc_id, text), ``labels`` (doc_id, quality, toxic), ``benchmark`` (item_id, text) and
``pages`` (page_id, url, html). Every job returns one row per document or page.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemap.llm.decontamination import decontaminate
from tastemap.llm.language_model import InterpolatedModel
from tastemap.llm.pieces import PieceTokenizer
from tastemap.llm.quality_classifier import fit_quality_classifier
from tastemap.llm.quality_rules import fit_label_model
from tastemap.llm.secret_scan import MASK, PATTERNS, scan_secrets, detect_secrets
from tastemap.llm.simhash import find_near_duplicate_groups
from tastemap.llm.text import expand_struct
from tastemap.llm.text_statistics import with_text_counts
from tastemap.llm.token_counts import TokenCounter
from tastemap.llm.tokenizer_files import default_path
from tastemap.llm.toxicity import fit_toxicity_model
from tastemap.llm.warc import read_archives, resolve_revisits, write_archives
from tastemap.sources.scratch import materialize, scratch_folder

PIECE_MODEL_FILE = "piece_bpe_32k.model"
TOKEN_RANKS_FILE = "byte_bpe_50k.tiktoken"

QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.5

NUM_FOLDS = 5
_UNLABELLED_FOLD, _UNCOUNTED_FOLD = 0, 1


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_training_labels(
    spark: SparkSession, data_dir: str, label_col: str
) -> DataFrame:
    """Load ``label_col`` from ``labels`` as (doc_id, label), excluding the 20% of documents held out for evaluation."""
    labels_df = table(spark, data_dir, "labels").where(~_in_fold(_UNLABELLED_FOLD))
    return labels_df.select("doc_id", F.col(label_col).alias("label"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each text's likelihood under a trigram model trained on 80% of the corpus, and a unigram baseline."""
    scores_df = InterpolatedModel(
        _texts(spark, data_dir), training=~_in_fold(_UNCOUNTED_FOLD)
    ).scores()
    renamed_df = scores_df.withColumnsRenamed(
        {"in_training": "held_out", "unigram_score": "base_score"}
    )
    return renamed_df.withColumn("held_out", ~F.col("held_out"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on the quality labels and predict the probability that each text is good."""
    counts_df = _load_text_counts(spark, data_dir)
    classifier = fit_quality_classifier(
        counts_df, load_training_labels(spark, data_dir, "quality")
    )
    return _select_predictions(classifier.apply(counts_df), QUALITY_THRESHOLD)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's hex fingerprint and the minimum id in its connected component of near duplicates."""
    groups_df = find_near_duplicate_groups(_texts(spark, data_dir))
    return groups_df.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spans of secrets in each text, without their values. Counts and digest cover pattern matches only."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret.kind.isin(*kinds))

    def format_spans(secrets: Column | str) -> Column:
        return F.array_join(
            F.transform(
                secrets, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    pattern_kinds = [kind for kind, *_ in PATTERNS]
    return scan_secrets(_texts(spark, data_dir), with_names=True).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in pattern_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*pattern_kinds)), 256).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives with deduplicated payloads, then read back and return the record metadata."""
    archive_dir = f"{scratch_folder(spark, 'archives')}/warc"
    write_archives(table(spark, data_dir, "pages"), archive_dir)
    records_df, errors_df = read_archives(spark, archive_dir, payloads=False)
    if error := errors_df.first():
        raise OSError(
            f"{error.file} was damaged after writing: {error.damage} at byte {error.offset}"
        )
    return resolve_revisits(records_df).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each text passes the weighted quality rule vote, and which rules voted against. Uses no labels."""
    counts_df = _load_text_counts(spark, data_dir)
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    failed_rules = F.array_join("objections", ",").alias("objections")
    scored_df = fit_label_model(counts_df).apply(counts_df)
    return scored_df.select(
        "doc_id",
        *count_cols,
        "base_failed",
        "kept",
        "quality_probability",
        failed_rules,
    )


def sentencepiece_ids(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Encode each text as piece ids and check whether they decode to the original text."""
    return encode_documents(_texts(spark, data_dir), model_path)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model on the toxicity labels and predict the probability that each text is toxic."""
    texts_df = _texts(spark, data_dir)
    scored_df = fit_toxicity_model(
        texts_df, load_training_labels(spark, data_dir, "toxic")
    ).apply(texts_df)
    return _select_predictions(
        scored_df, TOXICITY_THRESHOLD, "ordinary_likelihood", "toxic_likelihood"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's overlap with benchmark items and a digest of the matched item ids."""
    return decontaminate(
        _texts(spark, data_dir), table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def token_counts(
    spark: SparkSession, data_dir: str, ranks_path: str | None = None
) -> DataFrame:
    """Count each text's tokens before and after redacting secrets, and report how many characters were recounted."""
    counter = TokenCounter(spark, ranks_path or default_path(TOKEN_RANKS_FILE))
    texts_df = _texts(spark, data_dir).withColumn("secrets", detect_secrets("text"))
    indexed_df = counter.index(texts_df).withColumn("unredacted", F.col("n_tokens"))
    redactions = F.transform(
        "secrets", lambda secret: secret.withField("replacement", F.lit(MASK))
    )
    count_exprs = [
        "unredacted AS n_tokens",
        "n_tokens AS n_tokens_redacted",
        "size(secrets) AS n_edits",
        "recounted_chars",
    ]
    return counter.edit(indexed_df, redactions).selectExpr("doc_id", *count_exprs)


def encode_documents(
    documents_df: DataFrame, model_path: str | None = None
) -> DataFrame:
    """Tokenize each document and return ``doc_id``, ``piece_ids``, ``n_pieces`` and ``round_trip``."""
    tokenizer = PieceTokenizer(
        documents_df.sparkSession, model_path or default_path(PIECE_MODEL_FILE)
    )
    encoded_df = expand_struct(
        documents_df.select("doc_id", "text"), tokenizer.encode_and_verify("text")
    )
    return encoded_df.select(
        "doc_id",
        "piece_ids",
        F.size("piece_ids").cast("bigint").alias("n_pieces"),
        "round_trip",
    )


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "documents").select("doc_id", "text")


def _load_text_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute and materialize the text counts, so fitting and applying a model share a single scan of the texts."""
    return materialize(with_text_counts(_texts(spark, data_dir)).drop("text"))


def _in_fold(fold: int) -> Column:
    """Test fold membership by the CRC-32 of the id as a string, which any tool can reproduce. Null ids never match."""
    return (F.crc32(F.col("doc_id").cast("string")) % NUM_FOLDS).eqNullSafe(fold)


def _select_predictions(
    scored_df: DataFrame, threshold: float, *extra_cols: str
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored_df.select(
        "doc_id",
        _in_fold(_UNLABELLED_FOLD).alias("held_out"),
        "score",
        predicted,
        *extra_cols,
    )
