"""Validation, deduplication and late-arrival detection for raw records delivered by a feed."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from factorloom.functions.scalars import all_not_null, day
from factorloom.operators.grouping import aggregate, keep_last
from factorloom.operators.lookups import materialize_small_lookup
from factorloom.schemas import KEY

# The width of the stored ticker column, in characters.
MAX_TICKER_LENGTH = 50

IS_LOADABLE = f"({all_not_null(KEY)} AND length(ticker) <= {MAX_TICKER_LENGTH})"

# SQL databases ignore trailing spaces when they compare keys.
FITS_DATABASE_KEY = f"({IS_LOADABLE} AND NOT endswith(ticker, ' '))"

# Versions of a row are ordered by delivery, then by record within the delivery.
VERSION_COLUMNS = ("run_date", "record_id")

# Conditions a record must satisfy to pass the quality gate. A null result counts as a failure.
QUALITY_RULES = {
    "date": "trade_date <= run_date",
    "ticker": f"trim(ticker) != '' AND length(ticker) <= {MAX_TICKER_LENGTH}",
    "price": "generic > 0",
    "volume": "volume >= 0",
    "return": "return_generic >= -1 AND return_adj_generic >= -1",
}

_NUM_SALT_BUCKETS = 1024


def filter_loadable(deliveries: DataFrame) -> DataFrame:
    """Return records whose key satisfies the raw table's not-null and length constraints."""
    return deliveries.filter(IS_LOADABLE)


def filter_unloadable(deliveries: DataFrame) -> DataFrame:
    """Return distinct records whose key violates the raw table's not-null or length constraints."""
    return deliveries.filter(f"NOT {IS_LOADABLE}").distinct()


def filter_after_watermark(df: DataFrame, watermark: date | None) -> DataFrame:
    """Return rows dated strictly after ``watermark``, or all rows if it is None."""
    return df if watermark is None else df.filter(f"trade_date > {day(watermark)}")


def with_late_flag(
    df: DataFrame, arrivals: DataFrame, stored_watermark: date | None
) -> DataFrame:
    """Add ``was_late``, which is true for rows dated at or before their run's watermark.

    Appending runs in order advances the table's watermark to the latest date seen so far. Each run's
    watermark is therefore a running maximum over ``stored_watermark`` and the earlier runs in ``arrivals``,
    so runs don't need to be processed sequentially.
    """
    prior_runs_window = (
        "OVER (ORDER BY run_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    watermarks_df = aggregate(
        arrivals, ["run_date"], "max(trade_date) AS reached"
    ).selectExpr(
        "run_date",
        f"greatest({day(stored_watermark)}, max(reached) {prior_runs_window}) AS mark",
    )
    return df.join(materialize_small_lookup(watermarks_df), "run_date").selectExpr(
        *df.columns, "coalesce(trade_date <= mark, false) AS was_late"
    )


def deduplicate_within_delivery(deliveries: DataFrame) -> DataFrame:
    """Return the last loadable record for each delivery and key."""
    return keep_last(filter_loadable(deliveries), ["run_date", *KEY], ["record_id"])


def get_latest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest version of each key. Rows that didn't come from a delivery are treated as the oldest."""
    return keep_last(versions, KEY, VERSION_COLUMNS)


def get_first_arrivals(deliveries: DataFrame) -> DataFrame:
    """Return each key's last loadable record from the earliest delivery that contains one."""
    loadable_df = filter_loadable(deliveries).selectExpr(
        "*", "-unix_date(run_date) AS earliness"
    )
    return keep_last(loadable_df, KEY, ["earliness", "record_id"]).drop("earliness")


def with_failed_rules(deliveries: DataFrame) -> DataFrame:
    """Deduplicate records and add ``failed_rules``, a comma-separated list of the quality rules each one fails."""
    failure_exprs = ", ".join(
        f"IF({condition}, NULL, '{name}')" for name, condition in QUALITY_RULES.items()
    )
    return deliveries.distinct().selectExpr(
        "*", f"concat_ws(',', {failure_exprs}) AS failed_rules"
    )


def find_constraint_violations(
    deliveries: DataFrame, stored_df: DataFrame
) -> DataFrame:
    """Return one row for each not-null, length or primary-key constraint that a record would violate.

    A faulty feed may repeat one key across many records. To avoid skew, keys are salted for the
    aggregation and the join back, and only the per-bucket counts are combined in a single task.
    """
    salted_df = deliveries.selectExpr(
        "record_id",
        "run_date",
        *KEY,
        f"pmod(hash(record_id), {_NUM_SALT_BUCKETS}) AS salt",
    )
    salted_key = [*KEY, "run_date", "salt"]
    key_violations_df = (
        aggregate(salted_df.filter(all_not_null(KEY)), salted_key, "count(*) AS copies")
        .join(stored_df.selectExpr(*KEY, "true AS key_stored"), list(KEY), "left")
        .selectExpr(
            "*",
            "sum(copies) OVER (PARTITION BY trade_date, ticker, run_date) > 1 AS repeated_key",
        )
        .filter("key_stored OR repeated_key")
    )
    rules = {
        "null_trade_date": "trade_date IS NULL",
        "null_ticker": "ticker IS NULL",
        "ticker_too_long": f"length(ticker) > {MAX_TICKER_LENGTH}",
        "repeated_key": "repeated_key",
        "key_stored": "key_stored",
    }
    stack_args = ", ".join(
        f"'{name}', {condition}" for name, condition in rules.items()
    )
    return (
        salted_df.distinct()
        .join(key_violations_df, salted_key, "left")
        .selectExpr(
            "record_id",
            f"stack({len(rules)}, {stack_args}) AS (rule_name, broken)",
            "run_date",
        )
        .filter("broken")
        .drop("broken")
    )
