"""Import raw history exported from an external system."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorloom.functions.scalars import all_not_null
from factorloom.operators.cleaning import conform_to_schema
from factorloom.operators.grouping import aggregate
from factorloom.operators.lookups import salted_join
from factorloom.plans.writes import insert_missing
from factorloom.schemas import KEY, LONG, RAW, REJECTED_ROWS, schema_of
from factorloom.session import materialize, scratch_scope
from factorloom.sources.tables import ParquetTable, Table

log = logging.getLogger(__name__)


class ImportCounts(NamedTuple):
    """Counts of export rows that were inserted, already present or rejected."""

    imported: int
    already_stored: int
    refused: int


def with_import_status(export_df: DataFrame) -> DataFrame:
    """Conform the export to the raw schema, with a ``status`` of 'missing_key', 'repeated_key' or 'imported'.

    All rows with a duplicate key are rejected, even if they are identical. The result includes
    ``row_id``, which is generated if the export has none.
    """
    if "row_id" not in export_df.columns:
        export_df = materialize(
            conform_to_schema(export_df, RAW).withColumn(
                "row_id", F.monotonically_increasing_id()
            )
        )
    conformed_df = conform_to_schema(export_df, schema_of(RAW, row_id=LONG))
    duplicate_keys_df = aggregate(conformed_df, KEY, "count(*) AS copies").filter(
        "copies > 1"
    )
    status_expr = f"IF({all_not_null(KEY)}, IF(copies > 1, 'repeated_key', 'imported'), 'missing_key')"
    return salted_join(
        conformed_df, duplicate_keys_df, KEY, "row_id", "left"
    ).selectExpr(*conformed_df.columns, f"{status_expr} AS status")


def import_history(
    export_df: DataFrame, raw: Table, quarantine: ParquetTable | None = None
) -> ImportCounts:
    """Insert export rows whose key is not in ``raw``, regardless of date.

    Existing rows are unchanged and reruns are idempotent. Rows with a null or duplicate key are written
    to ``quarantine``; without that table, they abort the import with a ``ValueError``.
    """
    with scratch_scope():
        status_df = materialize(with_import_status(export_df))
        valid_df = status_df.filter("status = 'imported'")
        invalid_df = status_df.filter("status != 'imported'")
        invalid_count = invalid_df.count()
        if invalid_count and quarantine is None:
            raise ValueError(
                f"Nothing was imported, because of missing or repeated keys, such as {invalid_df.first()}."
            )
        if invalid_count:
            quarantine.append(
                invalid_df.select(*REJECTED_ROWS.names).exceptAll(quarantine.read())
            )
        imported_count = insert_missing(raw, valid_df)
        counts = ImportCounts(
            imported_count, valid_df.count() - imported_count, invalid_count
        )
    log.info("Import of a history: %s", counts)
    return counts
