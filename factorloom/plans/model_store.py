"""Persist model inputs and fitted ridge models as tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from factorloom.models.linear import TERMS, LinearModel
from factorloom.models.splits import split_at_latest
from factorloom.operators.lookups import create_local_df
from factorloom.schemas import COEFFICIENTS
from factorloom.sources.tables import Table


def export_splits(
    features: DataFrame, training_table: Table, scoring_table: Table
) -> tuple[int, int]:
    """Write the training rows and the latest month's rows to separate tables, and return both row counts."""
    training_df, scoring_df = split_at_latest(features)
    return training_table.replace(training_df), scoring_table.replace(scoring_df)


def model_to_df(spark: SparkSession, model: LinearModel | None) -> DataFrame:
    """Return one row per model term, or an empty DataFrame if ``model`` is None."""
    return create_local_df(
        spark,
        [(*term, model.training_rows) for term in model.terms()] if model else [],
        COEFFICIENTS,
    )


def save_model(spark: SparkSession, model: LinearModel, table: Table) -> None:
    """Overwrite ``table`` with the coefficients of ``model``."""
    table.replace(model_to_df(spark, model))


def load_model(table: Table) -> LinearModel:
    """Load the model written by ``save_model``."""
    rows_by_term = {row.term: row for row in table.read().collect()}
    if set(rows_by_term) != set(TERMS):
        raise ValueError(
            f"A stored model must have the terms {TERMS}, not {tuple(rows_by_term)}."
        )
    return LinearModel(
        tuple(rows_by_term[term].coefficient for term in TERMS),
        rows_by_term["intercept"].training_rows,
    )
