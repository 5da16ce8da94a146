"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorloom.operators.lookups import create_local_df

# Names that the operators use for their output and intermediate columns.
CLASHING_COLUMNS = (
    "bucket closest count digest document dropped draw evidence held_back held_out item key label length line n"
    " n_lines n_tokens offset page part payload row salt score shard size spans stays toxic vector"
).split()


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("extra") for name in CLASHING_COLUMNS if name not in df.columns}
    )


def make_documents_df(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = "doc_id long, text string",
) -> DataFrame:
    return with_clashing_columns(create_local_df(spark, rows, schema))


def words(
    rng: random.Random, count: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> list[str]:
    return ["".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(count)]


def apply_random_edits(
    rng: random.Random, original: Sequence[str], num_edits: int
) -> list[str]:
    """Return a copy with `num_edits` random word substitutions, deletions or insertions."""
    edited = list(original)
    for _ in range(num_edits):
        position, (num_deleted, num_inserted) = rng.randrange(len(edited)), rng.choice(
            [(1, 1), (1, 0), (0, 1)]
        )
        edited[position : position + num_deleted] = words(rng, num_inserted)
    return edited


def read_table_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )
