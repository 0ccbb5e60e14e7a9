"""Toxicity scoring that compares a text's per-token likelihood under toxic and non-toxic language models."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tastemap.kernels import BroadcastWrapper
from tastemap.kernels.arrays import to_list_array
from tastemap.llm.kneser_ney import MIN_DOCUMENTS, ClassLanguageModels, NgramFrequencies
from tastemap.llm.labels import fit_isotonic, join_labels
from tastemap.llm.text import (
    ALPHANUMERIC,
    Words,
    to_valid_utf8,
    hash_words,
    lengths_to_offsets,
    make_text_udf,
    expand_struct,
)
from tastemap.sources.scratch import materialize

_SLICE_BYTES = 2 << 20
_SKETCHES, _SKETCH_WORDS = 8, 5
_SCORE_COLUMNS = ("ordinary_likelihood", "toxic_likelihood", "score")


@dataclass(frozen=True)
class ToxicityTrainingConfig:
    """Training parameters for the toxicity model.

    Whole documents are sampled in hash order, up to ``sample_documents`` and ``sample_bytes`` per class, which bounds
    the size of the broadcast model. Words are truncated to ``stem_letters`` characters as a language-agnostic form of
    stemming. See ``ClassLanguageModels`` for ``discount`` and ``significance``; 10.83 corresponds to p = 0.001.
    """

    sample_documents: int = 20_000
    sample_bytes: int = 16 << 20
    stem_letters: int = 6
    discount: float = 0.75
    significance: float = 10.83
    folds: int = 4


@dataclass(frozen=True)
class ToxicityModel:
    vocabulary: pa.Array
    stem_letters: int
    classes: ClassLanguageModels
    calibration: tuple[np.ndarray, np.ndarray]

    def apply(self, documents: DataFrame) -> DataFrame:
        """Score ``text``, adding the ``ordinary_likelihood``, ``toxic_likelihood`` and ``score`` columns.

        The first two are mean per-token log-likelihoods (natural log); ``score`` is the calibrated probability of
        toxicity derived from their difference. Null or empty text is scored on the end-of-text token alone. Existing
        columns with these names are overwritten.
        """
        broadcast_model = documents.sparkSession.sparkContext.broadcast(
            BroadcastWrapper(self)
        )

        def score_texts(texts: pa.Array) -> pa.Array:
            model = broadcast_model.value
            non_toxic, toxic = _mean_log_likelihoods(
                model.classes,
                model.vocabulary,
                *_tokenize_and_stem(model.stem_letters, texts),
            )
            return pa.StructArray.from_arrays(
                [non_toxic, toxic, np.interp(toxic - non_toxic, *model.calibration)],
                _SCORE_COLUMNS,
            )

        return_type = (
            "struct<" + ", ".join(f"{name}: double" for name in _SCORE_COLUMNS) + ">"
        )
        return expand_struct(
            documents, make_text_udf(score_texts, return_type, _SLICE_BYTES)("text")
        )


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    config: ToxicityTrainingConfig = ToxicityTrainingConfig(),
) -> ToxicityModel:
    """Fit a model on a bounded sample of the ``documents`` (doc_id, text) that have ``labels`` (doc_id, label).

    Near-duplicates are dropped, and scores are calibrated on out-of-fold likelihoods. If either class is missing,
    every score falls back to the fraction of toxic labels, smoothed with one extra non-toxic document.
    """
    sample, toxic_prior = _sample_training_data(documents, labels, config)
    vocabulary, [*fold_models, full_model] = _fit_class_models(sample, config)
    broadcast_models = sample.sparkSession.sparkContext.broadcast(
        BroadcastWrapper((vocabulary, fold_models))
    )

    def compute_out_of_fold_margins(texts: pa.Array, folds: pa.Array) -> pa.Array:
        (vocab, models), tokenized = broadcast_models.value, _tokenize_and_stem(
            config.stem_letters, texts
        )
        non_toxic, toxic = np.swapaxes(
            [_mean_log_likelihoods(model, vocab, *tokenized) for model in models], 0, 1
        )
        return pa.array((toxic - non_toxic)[folds.to_numpy(), np.arange(len(texts))])

    out_of_fold = sample.select(
        make_text_udf(compute_out_of_fold_margins, "double")("text", "fold"), "label"
    ).toArrow()
    broadcast_models.unpersist()
    calibration = _calibrate(
        *(column.to_numpy() for column in out_of_fold), toxic_prior
    )
    return ToxicityModel(vocabulary, config.stem_letters, full_model, calibration)


def _sample_training_data(
    documents: DataFrame, labels: DataFrame, config: ToxicityTrainingConfig
) -> tuple[DataFrame, float]:
    """Return the sampled texts with ``label`` and ``fold``, and the toxic class prior over all labelled documents.

    Sampling uses only ids and sizes, so only the selected texts are shuffled.
    """
    texts = documents.select("doc_id", to_valid_utf8("text").alias("text"))
    doc_sizes = texts.groupBy("doc_id").agg(
        F.sum(F.octet_length("text") + 1).alias("bytes")
    )
    doc_sizes = materialize(join_labels(doc_sizes, labels))
    toxic_count, labelled_count = doc_sizes.agg(
        F.count_if(F.col("label") == 1), F.count("*")
    ).first()

    sort_keys = [F.xxhash64("doc_id"), "doc_id"]
    eligible_docs = doc_sizes.where(F.col("bytes") <= config.sample_bytes)
    docs_by_class = [
        eligible_docs.where(F.col("label") == label)
        .orderBy(*sort_keys)
        .limit(config.sample_documents)
        for label in (0, 1)
    ]
    cumulative_bytes = F.sum("bytes").over(
        Window.partitionBy("label").orderBy(*sort_keys)
    )
    selected_docs = (
        docs_by_class[0]
        .union(docs_by_class[1])
        .withColumn("bytes", cumulative_bytes)
        .where(F.col("bytes") <= config.sample_bytes)
    )
    sample = _drop_near_duplicates(
        texts.join(F.broadcast(selected_docs), "doc_id")
        .select("text", "label")
        .distinct()
    )
    fold = F.pmod(F.xxhash64("text"), F.lit(config.folds))
    return materialize(sample.withColumn("fold", fold)), toxic_count / (
        labelled_count + 1
    )


def _drop_near_duplicates(sample: DataFrame) -> DataFrame:
    """Deduplicate texts that share any MinHash band, since near-duplicates are not independent observations."""
    repartitioned = sample.repartition(
        sample.sparkSession.sparkContext.defaultParallelism
    )
    bands = make_text_udf(_compute_minhash_bands, "array<bigint>")("text")
    hashed_docs = materialize(
        repartitioned.withColumns(
            {"witness": F.xxhash64("text", "label"), "sketches": bands}
        )
    )
    doc_bands = hashed_docs.select("witness", F.explode("sketches").alias("sketch"))
    min_id_per_band = doc_bands.groupBy("sketch").agg(F.min("witness").alias("witness"))
    canonical_ids = (
        min_id_per_band.groupBy("witness").count().where(F.col("count") == _SKETCHES)
    )
    return hashed_docs.join(F.broadcast(canonical_ids), "witness", "left_semi").select(
        "text", "label"
    )


def _compute_minhash_bands(texts: pa.Array) -> pa.Array:
    """Compute LSH bands for each text, where a band is the sum of two MinHashes over its word shingles."""
    words = Words(pc.ascii_lower(texts), ALPHANUMERIC)
    token_ids, terms = words.tokens()
    text_starts, shingle_hashes = lengths_to_offsets(words.counts + 1)[:-1], np.zeros(
        len(token_ids), np.uint64
    )
    token_hashes = hash_words(terms)[token_ids]
    multipliers = (
        np.random.default_rng(0).integers(2**64, size=2 * _SKETCHES, dtype=np.uint64)
        | 1
    )
    for _ in range(_SKETCH_WORDS):
        shingle_hashes = np.roll(shingle_hashes, 1) * multipliers[0]
        shingle_hashes[text_starts] = 0
        shingle_hashes += token_hashes
    minhashes = np.array(
        [
            np.minimum.reduceat(shingle_hashes * multiplier, text_starts)
            for multiplier in multipliers
        ]
    )
    return to_list_array((minhashes[::2] + minhashes[1::2]).T.view(np.int64))


def _fit_class_models(
    sample: DataFrame, config: ToxicityTrainingConfig
) -> tuple[pa.Array, list[ClassLanguageModels]]:
    """Return the vocabulary and a list of models: one per held-out fold, then one fitted on all folds.

    N-grams are counted in Spark; only the aggregates are collected to the driver.
    """

    def stem_texts(texts: pa.Array) -> pa.Array:
        token_ids, stems, offsets = _tokenize_and_stem(config.stem_letters, texts)
        return pa.ListArray.from_arrays(
            offsets, stems.cast(pa.string()).take(token_ids)
        )

    texts = sample.select(
        F.xxhash64("text").alias("document"),
        (2 * F.col("fold") + F.col("label")).alias("cell"),
        make_text_udf(stem_texts, "array<string>")("text").alias("word"),
    )
    texts = texts.withColumn(
        "context", F.slice(F.array_prepend("word", ""), 1, F.size("word"))
    )
    tokens = texts.select("document", "cell", F.inline(F.arrays_zip("context", "word")))
    # Count each token as both a bigram and a unigram (null context).
    ngrams = tokens.withColumn("context", F.explode(F.array("context", F.lit(None))))
    counts_per_doc = ngrams.groupBy("context", "word", "cell", "document").count()
    cell_counts = [
        F.when(F.col("cell") == cell, F.col("count"))
        for cell in range(2 * config.folds)
    ]
    agg_exprs = [
        F.coalesce(agg_func(count), F.lit(0)).cast("int")
        for agg_func in (F.sum, F.count)
        for count in cell_counts
    ]
    frequencies = counts_per_doc.groupBy("context", "word").agg(
        F.array(*agg_exprs).alias("usage"), F.count("*").alias("documents")
    )
    frequencies = frequencies.where(
        F.isnull("context") | (F.col("documents") >= MIN_DOCUMENTS)
    ).toArrow()
    frequencies = frequencies.sort_by([("context", "ascending"), ("word", "ascending")])

    unigrams, bigrams = (
        frequencies.filter(pc.field("context").is_null()),
        frequencies.drop_null(),
    )
    vocabulary = unigrams["word"].combine_chunks()
    context_ids, word_ids = (
        _lookup_vocabulary_ids(bigrams[column], vocabulary)
        for column in ("context", "word")
    )
    shape = (len(NgramFrequencies._fields), config.folds, 2)
    unigrams, bigrams = (
        pc.list_flatten(table["usage"]).to_numpy().reshape(-1, *shape)
        for table in (unigrams, bigrams)
    )
    # Append a zero-count entry for out-of-vocabulary words.
    unigrams = np.concatenate([unigrams, np.zeros((1, *shape), unigrams.dtype)])

    def fit_without_fold(held_out_fold: int) -> ClassLanguageModels:
        train_mask = np.arange(config.folds) != held_out_fold
        train_frequencies = (
            NgramFrequencies(*counts[:, :, train_mask].sum(axis=2).transpose(1, 2, 0))
            for counts in (unigrams, bigrams)
        )
        return ClassLanguageModels(
            *train_frequencies,
            context_ids,
            word_ids,
            config.discount,
            config.significance,
        )

    return vocabulary, [
        fit_without_fold(held_out_fold) for held_out_fold in range(config.folds + 1)
    ]


def _tokenize_and_stem(
    stem_length: int, texts: pa.Array
) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Return each token's stem index, the array of stems, and the token offsets that delimit the texts."""
    words = Words(texts, ALPHANUMERIC)
    token_ids, terms = words.tokens()
    return (
        token_ids,
        pc.utf8_slice_codeunits(pc.utf8_lower(terms), 0, stem_length),
        lengths_to_offsets(words.counts + 1),
    )


def _lookup_vocabulary_ids(stems: pa.Array, vocabulary: pa.Array) -> np.ndarray:
    return (
        pc.index_in(stems.cast(vocabulary.type), vocabulary)
        .fill_null(len(vocabulary))
        .to_numpy()
        .astype(np.int64)
    )


def _mean_log_likelihoods(
    class_models: ClassLanguageModels,
    vocabulary: pa.Array,
    token_ids: np.ndarray,
    stems: pa.Array,
    offsets: np.ndarray,
) -> np.ndarray:
    """Return each text's mean log-likelihood, one row per class. A first word's context is the end-of-text token."""
    word_ids = _lookup_vocabulary_ids(stems, vocabulary)[token_ids]
    log_probs = np.log(class_models.probabilities(np.roll(word_ids, 1), word_ids))
    return np.add.reduceat(log_probs, offsets[:-1], axis=1) / np.diff(offsets)


def _calibrate(
    margins: np.ndarray, labels: np.ndarray, toxic_prior: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit an isotonic mapping from margin to toxicity probability, reweighting the sample to the class priors."""
    if len(set(labels)) < 2:
        return fit_isotonic([(0, toxic_prior, 1)])
    weights = np.where(
        labels, toxic_prior / labels.mean(), (1 - toxic_prior) / (1 - labels.mean())
    )
    unique_margins, bin_indices = np.unique(margins.round(9), return_inverse=True)
    bin_weights = np.bincount(bin_indices, weights)
    return fit_isotonic(
        list(
            zip(
                unique_margins,
                np.bincount(bin_indices, weights * labels) / bin_weights,
                bin_weights,
            )
        )
    )
