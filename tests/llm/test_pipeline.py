import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tastemap.llm import queries
from tastemap.llm.pieces import PieceTokenizer
from tastemap.llm.tokenizer_files import default_path
from tastemap.sources import files
from tastemap.sources.scratch import materialize, scratch_folder
from tests.helpers import assert_same_rows
from tests.llm.corpus import generate_text, write_tables

JOBS = [
    queries.language_model_scores,
    queries.quality_scores,
    queries.simhash_groups,
    queries.secret_spans,
    queries.warc_round_trip,
    queries.quality_rule_verdicts,
    queries.sentencepiece_ids,
    queries.toxicity_scores,
    queries.benchmark_overlap,
    queries.token_counts,
    corpus_pipeline.run,
]


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_empty_input_returns_no_rows(spark, empty_corpus, job):
    assert job(spark, empty_corpus).collect() == []


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    # The insults and the password are synthetic test data.
    question = generate_text(900, 30)
    clean_docs = [(i, generate_text(i)) for i in range(100, 220)] + [
        (None, generate_text(5)),
        (6, generate_text(6, 30_000)),
    ]
    toxic_docs = [
        (i, f"{generate_text(i, 50)} you blockhead {generate_text(-i, 50)} blockheads")
        for i in range(300, 360)
    ]
    duplicates = [
        (101, generate_text(101)),
        (400, generate_text(102).upper().replace("É", "é")),
        (401, generate_text(6, 30_000) + " more"),
    ]
    docs_with_leaks = [
        (1, f"{generate_text(1)} {question} {generate_text(2)}"),
        (2, question),
        (3, f"{generate_text(3)} password = hunter2hunter2"),
    ]
    labels = [(i, 1, int(i >= 300)) for i in (*range(100, 200), *range(300, 350))]
    documents = [
        *clean_docs,
        *toxic_docs,
        *duplicates,
        *docs_with_leaks,
        (10, None),
        (11, ""),
    ]
    data_dir = write_tables(
        tmp_path, documents=documents, labels=labels, benchmark=[(1, question)]
    )

    df = queries.table(spark, data_dir, "documents").withColumn(
        "n_chars", F.length("text").cast("bigint")
    )
    input_dtypes, row_counts = df.dtypes, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        df = materialize(stage(spark, df, data_dir))
        assert df.dtypes == input_dtypes
        row_counts.append(df.count())
    assert row_counts == [
        len(documents) - len(toxic_docs) - n_dropped for n_dropped in (0, 4, 5, 5)
    ]
    modified_docs = [
        (1, f"{generate_text(1)} \n. {generate_text(2)}"),
        (3, f"{generate_text(3)} password = [REDACTED]"),
        (10, None),
    ]
    expected = [
        (doc_id, text, text and len(text), "extra")
        for doc_id, text in clean_docs + modified_docs
    ]
    assert_same_rows(df.select("doc_id", "text", "n_chars", "score"), expected)

    decoded = PieceTokenizer(spark, default_path(queries.PIECE_MODEL_FILE)).decode(
        "piece_ids"
    )
    encoded = corpus_pipeline.STAGES[-1][1](spark, df, data_dir)
    assert_same_rows(
        encoded.select("doc_id", decoded),
        [(doc_id, text or "") for doc_id, text in clean_docs + modified_docs],
    )


def test_removes_all_passages_when_benchmark_exceeds_single_broadcast(spark, tmp_path):
    questions = [
        f"{generate_text(seed, 30)} {str(seed) * 400_000}" for seed in (900, 901)
    ]
    documents = [
        (seed, f"{generate_text(1)} {generate_text(seed, 30)}")
        for seed in (900, 901, 902)
    ]
    data_dir = write_tables(
        tmp_path, documents=documents, benchmark=list(enumerate(questions))
    )
    cleaned = corpus_pipeline.remove_benchmark_passages(
        spark, queries.table(spark, data_dir, "documents"), data_dir
    )
    assert_same_rows(
        cleaned.select("doc_id", "text"),
        [
            (900, f"{generate_text(1)} \n."),
            (901, f"{generate_text(1)} \n."),
            documents[2],
        ],
    )


def test_removes_benchmark_match_created_by_earlier_removal(spark, tmp_path):
    first_half = "one two three four five six"
    second_half = "seven eight nine ten eleven twelve"
    inner_passage = "what is asked"
    documents = [
        (
            1,
            f"{generate_text(1)} {first_half} {inner_passage} {second_half} {generate_text(2)}",
        ),
        (2, f"{first_half} {inner_passage} {second_half} end"),
    ]
    data_dir = write_tables(
        tmp_path,
        documents=documents,
        benchmark=[(1, f"{first_half} {second_half}"), (2, inner_passage)],
    )
    cleaned = corpus_pipeline.remove_benchmark_passages(
        spark, queries.table(spark, data_dir, "documents"), data_dir
    )
    assert_same_rows(
        cleaned.select("doc_id", "text"),
        [(1, f"{generate_text(1)} \n {generate_text(2)}")],
    )


def test_run_keeps_only_final_output_in_scratch_folder(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        documents=[(1, generate_text(1)), (2, generate_text(1)), (3, generate_text(3))],
    )
    scratch_root = scratch_folder(spark, "probe").rpartition("/")[0]
    existing_entries = set(files.list_names(spark, scratch_root))
    result = corpus_pipeline.run(spark, data_dir)
    assert len(set(files.list_names(spark, scratch_root)) - existing_entries) == 1
    assert_same_rows(result.select("doc_id", "round_trip"), [(1, True), (3, True)])
