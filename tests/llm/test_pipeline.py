"""End-to-end pipeline tests on a synthetic corpus seeded with records for each stage to remove."""

import random

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import udf

import corpus_pipeline
from factorloom.llm import stages
from factorloom.llm.jaccard import similarity_components
from factorloom.llm.warc import write_archive
from tests.compare import assert_rows_equal
from tests.llm.builders import make_documents_df, apply_random_edits, words
from tests.llm.test_jaccard import brute_force_clusters, make_near_duplicate_corpus
from tests.llm.test_packing import count_valid_sequences, reference_split_into_pieces
from tests.llm.test_warc import NOON, PAGES_SCHEMA

SCHEMA = "doc_id long, text string, n_chars long"
RNG = random.Random(0)
BENCHMARK_ITEM = words(RNG, 30)
CLEAN_TEXTS = {doc_id: " ".join(words(RNG, 120)) for doc_id in range(100)}
TOXIC_TEXTS = {
    doc_id: " ".join(words(RNG, 120)) + " grobnik" for doc_id in range(100, 130)
}
EDGE_CASE_TEXTS = {300: None, 301: "", None: "no id"}
TEXTS = {
    **{
        doc_id: text + "\nShare this page" * (doc_id % 4 == 0)
        for doc_id, text in CLEAN_TEXTS.items()
    },
    **TOXIC_TEXTS,
    **EDGE_CASE_TEXTS,
    200: "share this page\n",
    201: CLEAN_TEXTS[1],
    202: " ".join(apply_random_edits(RNG, CLEAN_TEXTS[2].split(), 1)),
    203: " ".join(words(RNG, 80) + apply_random_edits(RNG, BENCHMARK_ITEM, 2)),
}
EXPECTED_RETAINED_TEXTS = {**CLEAN_TEXTS, **EDGE_CASE_TEXTS}


def make_rows_with_length(texts: dict) -> list[tuple]:
    return [
        (doc_id, text, text and len(text) or None) for doc_id, text in texts.items()
    ]


def write_corpus(
    spark, output_dir, texts: dict, labels: list[tuple], benchmark_items: list[tuple]
) -> str:
    make_documents_df(spark, make_rows_with_length(texts), SCHEMA).write.parquet(
        f"{output_dir}/documents.parquet"
    )
    make_documents_df(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{output_dir}/labels.parquet"
    )
    make_documents_df(
        spark, benchmark_items, "item_id long, text string"
    ).write.parquet(f"{output_dir}/benchmark.parquet")
    return str(output_dir)


def test_each_stage_removes_exactly_the_expected_documents(
    spark, tmp_path, monkeypatch
):
    labels = [(doc_id, int(doc_id in TOXIC_TEXTS)) for doc_id in range(20, 125)]
    corpus_dir = write_corpus(
        spark, tmp_path, TEXTS, labels, [(0, " ".join(BENCHMARK_ITEM))]
    )
    stage_inputs = []

    def capture_input(stage: stages.Stage) -> stages.Stage:
        return lambda session, df, data_dir: stage_inputs.append(df) or stage(
            session, df, data_dir
        )

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, capture_input(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    packed_df = corpus_pipeline.run(spark, corpus_dir)
    placements = packed_df.collect()
    stage_outputs = [*stage_inputs[1:], packed_df]

    retained_ids = [
        set(TEXTS),
        *({row.doc_id for row in output_df.collect()} for output_df in stage_outputs),
    ]
    assert [
        before - after for before, after in zip(retained_ids, retained_ids[1:])
    ] == [set(TOXIC_TEXTS), {200}, {201, 202}, {203}, set()]
    expected_df = make_documents_df(
        spark, make_rows_with_length(EXPECTED_RETAINED_TEXTS), SCHEMA
    )
    assert all(
        output_df.dtypes == expected_df.dtypes for output_df in stage_outputs[:-1]
    )
    assert_rows_equal(stage_outputs[-2], expected_df)
    assert_rows_equal(
        [row[:5] for row in placements],
        [
            (*p[:4], p[5])
            for p in reference_split_into_pieces(
                list(EXPECTED_RETAINED_TEXTS.items()), 2048
            )
        ],
    )
    assert count_valid_sequences(placements, 2048) < len(placements) / 3


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, {}, [], [])
    ).isEmpty()


@pytest.fixture
def failing_once():
    """Return a transform that fails the first attempt of every task midway to simulate executor loss."""

    def fail_on_first_attempt(row_id):
        if row_id % 50 == 49 and TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("task killed by the test")
        return True

    def inject_failures(df: DataFrame, id_col: str) -> DataFrame:
        return df.repartition(2).filter(
            udf(fail_on_first_attempt, "boolean").asNondeterministic()(id_col)
        )

    return inject_failures


def test_task_retries_do_not_change_clusters_or_archives(spark, tmp_path, failing_once):
    rows = make_near_duplicate_corpus(seed=5)
    assert_rows_equal(
        similarity_components(failing_once(make_documents_df(spark, rows), "doc_id")),
        brute_force_clusters(rows),
    )
    pages_df = make_documents_df(
        spark,
        [(n, f"http://example.com/{n}", text[:900]) for n, text in rows],
        PAGES_SCHEMA,
    )
    archive = write_archive(failing_once(pages_df, "page_id"), str(tmp_path), NOON)
    records_df = archive.fetch(archive.captures_of(pages_df))
    assert_rows_equal(
        records_df.selectExpr("page_id", "string(payload)"),
        pages_df.select("page_id", "html"),
    )
