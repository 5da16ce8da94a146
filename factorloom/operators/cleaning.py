"""Cleaning and schema normalization for external data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from factorloom.functions.scalars import finite_or_null
from factorloom.schemas import SchemaMismatchError

# Alternative column names used by external systems, in normalized form.
_COLUMN_ALIASES = {"signal": "signallabel"}


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinity with null in every double column.

    Spark treats NaN as a value and sorts it highest, so a single NaN would corrupt a mean,
    percentile or rank.
    """
    quoted_cols = [(f"`{name}`", dtype) for name, dtype in df.dtypes]
    return df.selectExpr(
        *(
            f"{finite_or_null(name)} AS {name}" if dtype == "double" else name
            for name, dtype in quoted_cols
        )
    )


def match_columns(source_columns: Sequence[str], schema: StructType) -> dict[str, str]:
    """Map each column of ``schema`` to the matching name in ``source_columns``.

    Matching ignores case, spaces and underscores, so ``TradeDate`` matches ``trade_date``.
    """

    def normalize_name(name: str) -> str:
        normalized = name.lower().replace("_", "").replace(" ", "")
        return _COLUMN_ALIASES.get(normalized, normalized)

    by_normalized_name = {normalize_name(name): name for name in source_columns}
    if missing := [
        name for name in schema.names if normalize_name(name) not in by_normalized_name
    ]:
        raise SchemaMismatchError(
            f"Found no column for {missing} among {list(source_columns)}."
        )
    return {name: by_normalized_name[normalize_name(name)] for name in schema.names}


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Rename external columns using ``match_columns`` and cast them to ``schema``. Extra columns are dropped."""
    column_mapping = match_columns(df.columns, schema)
    cast_exprs = (
        f"CAST(`{column_mapping[f.name]}` AS {f.dataType.simpleString()}) AS {f.name}"
        for f in schema
    )
    return nullify_non_finite(nullify_non_finite(df).selectExpr(*cast_exprs))
