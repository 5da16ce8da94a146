"""Remove lines shared by many documents, storing the line counts in LSM-style levels of sorted runs.

A line's key is the line with leading and trailing ASCII whitespace stripped and A to Z lowercased. A
run is a bucketed table of sorted 128-bit key hashes and their document counts. Each new batch is
anti-joined (sort-merge) against the keys already known to be frequent, and its remaining counts are
written as a level 0 run. When a level reaches ``fanout`` runs, they are compacted into one run at the
next level, which keeps both the run count and write amplification low. All runs use the same
bucketing, so neither the join nor compaction shuffles the stored data.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from factorloom.llm.tasks import Columns, clean_text, map_texts, select_texts
from factorloom.operators.lookups import create_local_df, salted_join
from factorloom.session import materialize, make_scratch_path, get_shuffle_partitions
from factorloom.sources.folders import Folder
from factorloom.sources.tables import ConcurrentWriteError

_RUN_SCHEMA = "line_hash binary, documents long"
_STATES_DIR = "_states"


class _StoreState(NamedTuple):
    version: int
    min_documents: int
    buckets: int
    # Directory names of the active runs, grouped by level.
    levels: list[list[str]]
    batches: list[str]


def dedup_lines(
    documents_df: DataFrame, min_documents: int = 10, num_batches: int = 4
) -> DataFrame:
    """Remove every line whose key occurs in at least ``min_documents`` documents.

    The corpus is added to a new ``LineStore`` in ``num_batches`` batches, which bounds the size of each
    shuffle and does not affect the result. See ``LineStore.strip`` for the output format.
    """
    spark = documents_df.sparkSession
    store = LineStore(spark, make_scratch_path(spark, "line-runs"), min_documents)
    hashed_df = materialize(_hash_lines(documents_df))
    for batch_index in range(num_batches):
        store.add_hashed(
            hashed_df.filter(
                F.pmod(F.xxhash64("document.doc_id"), F.lit(num_batches)) == batch_index
            ),
            str(batch_index),
        )
    return _drop_lines(documents_df, hashed_df, store.frequent())


class LineStore:
    """Persistent store at ``path`` for the line counts of all batches added so far.

    For incremental processing, call ``add`` and then ``strip`` for each batch. Documents are identified
    by ``doc_id``, or by their text if it is null, and each must be added in only one batch.
    ``buckets`` (by default the session's shuffle partition count) and ``min_documents`` are fixed by the
    first batch. The store supports one writer at a time and never deletes the runs it has compacted.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        min_documents: int = 10,
        fanout: int = 3,
        buckets: int | None = None,
    ):
        if fanout < 2:
            raise ValueError("A merge needs a fanout of at least 2.")
        self.spark, self.fanout = spark, fanout
        self._folder = Folder(spark, path)
        state_files = [
            name for name in self._folder.names(_STATES_DIR) if name.endswith(".json")
        ]
        if state_files:
            self._state = _StoreState(
                **json.loads(self._folder.read_text(f"{_STATES_DIR}/{state_files[-1]}"))
            )
        else:
            self._state = _StoreState(
                0, min_documents, buckets or get_shuffle_partitions(spark), [[]], []
            )
        if self._state.min_documents != min_documents:
            raise ValueError(
                f"The runs at {path} stop counting at {self._state.min_documents} documents."
            )

    def runs_per_level(self) -> list[int]:
        """Return the number of active runs in each level, starting at level 0."""
        return [len(level) for level in self._state.levels]

    def add(self, documents_df: DataFrame, batch_id: str) -> None:
        """Atomically add the line counts of a batch. Adding the same ``batch_id`` again is a no-op."""
        self.add_hashed(_hash_lines(documents_df), batch_id)

    def add_hashed(self, hashed_df: DataFrame, batch_id: str) -> None:
        """Like ``add``, for documents whose lines are already hashed."""
        if batch_id in self._state.batches:
            return
        lines_df = hashed_df.selectExpr(
            "coalesce(document.doc_id, document.text_hash) AS holder",
            "explode(array_compact(line_hashes)) AS line_hash",
        )
        counts_df = lines_df.groupBy("line_hash").agg(
            F.count_distinct("holder").alias("documents")
        )
        partitioned_df = counts_df.repartition(self._state.buckets, "line_hash")
        run = self._write_run(
            partitioned_df.join(self.frequent().hint("merge"), "line_hash", "left_anti")
        )
        self._publish(
            levels=self._compacted_with(run), batches=[*self._state.batches, batch_id]
        )

    def frequent(self) -> DataFrame:
        """Return the ``line_hash`` of every key that occurs in at least ``min_documents`` of the added documents."""
        merged_df = self._merge([run for level in self._state.levels for run in level])
        return merged_df.filter(F.col("documents") >= self._state.min_documents).select(
            "line_hash"
        )

    def strip(self, documents_df: DataFrame) -> DataFrame:
        """Remove the lines currently known to be frequent, and add ``n_lines`` and ``n_dropped`` columns.

        Text is split and rejoined on line feeds. Blank lines are always kept. Null or empty text counts
        as one empty line and is returned as an empty string. All rows, including duplicates, are returned
        with their other columns. Existing ``n_lines`` and ``n_dropped`` columns are overwritten.
        """
        return _drop_lines(
            documents_df, materialize(_hash_lines(documents_df)), self.frequent()
        )

    def _compacted_with(self, run: str) -> list[list[str]]:
        levels = [list(level) for level in self._state.levels]
        for level in levels:
            level.append(run)
            if len(level) < self.fanout:
                return levels
            run = self._write_run(self._merge(level))
            level.clear()
        return [*levels, [run]]

    def _merge(self, runs: list[str]) -> DataFrame:
        if not runs:
            return create_local_df(self.spark, [], _RUN_SCHEMA)
        # Spark 4.1 treats a union of unfiltered bucketed scans as co-partitioned by bucket without actually
        # aligning them, which would leave counts unmerged. Any filter on the scans makes it align them.
        union_df = reduce(
            DataFrame.unionByName,
            (self._read_run(run).filter("documents > 0") for run in runs),
        )
        return union_df.groupBy("line_hash").agg(F.sum("documents").alias("documents"))

    def _write_run(self, counts_df: DataFrame) -> str:
        with self._folder.attempt("run-") as run, self._table_name() as table:
            writer = counts_df.write.bucketBy(self._state.buckets, "line_hash").sortBy(
                "line_hash"
            )
            writer.saveAsTable(table, format="parquet", path=run.path)
            run.kept = True
        return run.name

    def _read_run(self, run: str) -> DataFrame:
        with self._table_name() as table:
            bucket_clause = f"CLUSTERED BY (line_hash) SORTED BY (line_hash) INTO {self._state.buckets} BUCKETS"
            sql_args = {"path": f"{self._folder.path}/{run}"}
            self.spark.sql(
                f"CREATE TABLE {table} ({_RUN_SCHEMA}) USING parquet {bucket_clause} LOCATION :path",
                sql_args,
            )
            return self.spark.table(table)

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a temporary table name, and drop the table on exit.

        Spark keeps bucketing metadata only in its catalog, so a run is registered as an external table
        while it is being opened or written.
        """
        name = f"line_run_{uuid.uuid4().hex}"
        try:
            yield name
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")

    def _publish(self, **changes) -> None:
        state = self._state._replace(version=self._state.version + 1, **changes)
        if not self._folder.create_text(
            f"{_STATES_DIR}/{state.version:010d}.json", json.dumps(state._asdict())
        ):
            raise ConcurrentWriteError(
                f"Another job added a batch to {self._folder.path}."
            )
        self._state = state


def _document_key() -> Column:
    """Return a null-safe join key that distinguishes rows with the same id but different text."""
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(clean_text()).alias("text_hash"),
    )


def _hash_lines(documents_df: DataFrame) -> DataFrame:
    """Return the hash of each line's key per document, with null for blank lines."""

    def hash_chunk(chunk: pa.RecordBatch) -> Columns:
        # On bytes, lower() and strip() affect only ASCII characters, which matches the key definition.
        texts = chunk["text"].cast(pa.large_binary()).to_pylist()
        keys = (map(bytes.strip, text.lower().split(b"\n")) for text in texts)
        hashes = [
            [xxh3_128_digest(key) if key else None for key in lines] for lines in keys
        ]
        return {"document": chunk["document"], "line_hashes": hashes}

    keyed_df = select_texts(documents_df, _document_key().alias("document"))
    return map_texts(
        keyed_df,
        hash_chunk,
        "document struct<doc_id: long, text_hash: long>, line_hashes array<binary>",
    )


def _drop_lines(
    documents_df: DataFrame, hashed_df: DataFrame, frequent_df: DataFrame
) -> DataFrame:
    lines_df = hashed_df.select(
        "document", F.posexplode("line_hashes").alias("line", "line_hash")
    ).dropna()
    matches_df = salted_join(lines_df, frequent_df, "line_hash", "document")
    dropped_df = matches_df.groupBy("document").agg(
        F.collect_set("line").alias("dropped")
    )

    rows_df = documents_df.select(
        _document_key().alias("document"), F.struct("*").alias("row")
    )
    joined_df = rows_df.join(dropped_df.hint("shuffle_hash"), "document", "left")
    dropped_positions = F.coalesce("dropped", F.array().cast("array<int>"))

    def build_output_row(lines: Column) -> Column:
        kept_positions = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), dropped_positions
        )
        return (
            F.col("row")
            .withField(
                "text",
                F.array_join(
                    F.transform(kept_positions, lambda position: lines[position]), "\n"
                ),
            )
            .withField("n_lines", F.size(lines).cast("long"))
            .withField("n_dropped", F.size(dropped_positions).cast("long"))
        )

    # Bind the split text to a lambda argument so it is evaluated once per row, not once per kept line.
    return joined_df.select(
        F.inline(
            F.transform(
                F.array(F.split(clean_text("row.text"), "\n", -1)), build_output_row
            )
        )
    )
