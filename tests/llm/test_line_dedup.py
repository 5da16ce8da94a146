import random
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from factorloom.llm import queries, queries_sql
from factorloom.llm.line_dedup import LineStore, dedup_lines
from tests.compare import assert_matches_sql, assert_rows_equal
from tests.llm.builders import make_documents_df
from tests.metering import metered

RESULT_COLUMNS = ("doc_id", "text", "n_lines", "n_dropped")


def reference_line_dedup(rows: list[tuple], min_documents: int) -> list[tuple]:
    docs_by_line = defaultdict(set)
    split_docs = [(doc_id, text, (text or "").split("\n")) for doc_id, text in rows]
    for doc_id, text, lines in split_docs:
        for line in lines:
            docs_by_line[line.encode().strip().lower()].add(
                text if doc_id is None else doc_id
            )
    docs_by_line[b""] = set()
    result = []
    for doc_id, _, lines in split_docs:
        retained_lines = [
            line
            for line in lines
            if len(docs_by_line[line.encode().strip().lower()]) < min_documents
        ]
        result.append(
            (
                doc_id,
                "\n".join(retained_lines),
                len(lines),
                len(lines) - len(retained_lines),
            )
        )
    return result


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "Menu\n\nÉ\ntwice\n"),
        (4, " \tMENU\x0b\r\n \né\ntwice\ntwice"),
        (None, "menu\n\né\n menu"),
        *[(5, "repeated row")] * 3,
        (5, "same id\nmenu"),
        (6, "\n".join(f"line {number}\nmenu" for number in range(100_000))),
    ]
    deduped_df = dedup_lines(make_documents_df(spark, rows), min_documents=3)
    assert_rows_equal(
        deduped_df.select(*RESULT_COLUMNS, "dropped"),
        [(*row, "extra") for row in reference_line_dedup(rows, 3)],
    )
    assert dedup_lines(make_documents_df(spark, [])).isEmpty()


def test_store_compacts_batches_into_sorted_runs_and_merges_without_shuffle(
    spark, tmp_path
):
    rng, rows, levels = random.Random(0), [], []
    for batch in range(5):
        batch_rows = [
            (
                20 * batch + n,
                "\n".join(["footer", *map(str, rng.sample(range(150), 6))]),
            )
            for n in range(20)
        ]
        rows += batch_rows
        store = LineStore(spark, str(tmp_path), min_documents=4, fanout=2, buckets=3)
        for _ in range(2):
            store.add(make_documents_df(spark, batch_rows), f"batch {batch}")
        levels.append(store.runs_per_level())
    assert levels == [[1], [0, 1], [1, 1], [0, 0, 1], [1, 0, 1]]
    assert_rows_equal(
        store.strip(make_documents_df(spark, rows)).select(*RESULT_COLUMNS),
        reference_line_dedup(rows, 4),
    )

    for run_dir in tmp_path.glob("run-*"):
        buckets = [
            pq.read_table(path).to_pydict() for path in run_dir.glob("*.parquet")
        ]
        assert len(buckets) == 3 and all(
            bucket["line_hash"] == sorted(bucket["line_hash"]) for bucket in buckets
        )
        # The footer reached the frequency threshold in the first batch, so later runs don't count it again.
        assert max(count for bucket in buckets for count in bucket["documents"]) <= 20
    with metered(spark) as metrics:
        frequent_lines = store.frequent().collect()
    line_counts = Counter(line for _, text in rows for line in text.split("\n"))
    assert (
        len(frequent_lines) == sum(count >= 4 for count in line_counts.values())
        and metrics.scanned
        and not metrics.shuffled
    )
    with pytest.raises(ValueError, match="4 documents"):
        LineStore(spark, str(tmp_path), min_documents=5)


def test_query_matches_reference_sql(spark, data_dir):
    assert_matches_sql(
        queries.deduplicated_lines(spark, data_dir),
        queries_sql.DEDUPLICATED_LINES,
        data_dir,
    )
