"""Table storage backed by a SQL database and accessed over JDBC."""

from __future__ import annotations

import uuid
from collections.abc import Collection, Iterator, Mapping
from contextlib import contextmanager
from datetime import date
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, IntegralType, StructType

from factorloom.functions.scalars import in_dates
from factorloom.operators.cleaning import conform_to_schema, match_columns
from factorloom.operators.grouping import aggregate
from factorloom.operators.lookups import create_local_df
from factorloom.schemas import KEY, STRING, SchemaMismatchError, schema_of
from factorloom.session import cached
from factorloom.sources.jdbc import Database

DEFAULT_NUM_CONNECTIONS = 8

_NUM_SHARDS = 1024
_MAX_STAGING_ATTEMPTS = 3
# Expressions for the extra columns, derived from the key, that are added to tables created by this module.
_HELPER_COLUMN_EXPRS = {
    "shard": f"CAST(pmod(xxhash64({', '.join(KEY)}), {_NUM_SHARDS}) AS INT)",
    "ticker_digest": "sha2(ticker, 256)",
}
_HELPER_SCHEMA = schema_of(shard=IntegerType(), ticker_digest=STRING)


def create_embedded_database(spark: SparkSession) -> dict[str, str]:
    """Return JDBC options for a new in-memory Derby database, which opens no network port.

    The database is visible only to the process that created it, so it works in local mode but not on a cluster.
    """
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Executors can't reach an embedded database; pass the JDBC options of a real one."
        )
    # Stop Derby from writing a log file to the working directory. Errors are still raised as exceptions.
    properties = spark._jvm.java.lang.System.getProperties()
    properties.putIfAbsent(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    return {"url": f"jdbc:derby:memory:factorloom_{uuid.uuid4().hex};create=true"}


class DatabaseTable:
    """A table keyed by date and ticker that Spark reads and writes over ``connections`` parallel JDBC connections.

    ``options`` are Spark's JDBC options. An existing table is used as is: its column names may be spelled
    differently (e.g. ``TradeDate``), and no columns are added or renamed.

    Tables created by this class have a primary key. If ``ticker_length`` is set, the key is the date and
    ticker. Otherwise tickers have unbounded length and cannot be indexed, so the key uses the ticker's
    digest instead. These tables also have an indexed ``shard`` column, a hash of the key used to
    partition reads evenly.

    Spark commits each partition independently, so a failed job leaves a partial write and a retried
    task may write duplicates. Rows are therefore written to a staging table, verified by row count, and
    published in a single transaction. A key constraint violation raises ``KeyViolationError``.
    """

    date_column = "trade_date"

    def __init__(
        self,
        spark: SparkSession,
        options: Mapping[str, str],
        name: str,
        schema: StructType,
        connections: int = DEFAULT_NUM_CONNECTIONS,
        *,
        ticker_length: int | None = None,
    ):
        self.spark = spark
        self.database = Database(spark, options)
        self.name = name
        self.schema = schema
        self.connections = connections
        self.ticker_length = ticker_length

    def read(self, dates: Collection[date] | None = None) -> DataFrame:
        """Read the table, optionally filtered to ``dates``. Filters and projections are pushed down to the database."""
        db_schema = self.database.schema_of(self.name)
        if db_schema is None:
            return create_local_df(self.spark, [], self.schema)
        predicates = (
            self._shard_ranges()
            if "shard" in db_schema.names
            else self._date_ranges(db_schema)
        )
        jdbc_df = self.database.reader().jdbc(
            self.database.options["url"], self.name, predicates=predicates
        )
        df = conform_to_schema(jdbc_df, self.schema)
        return df if dates is None else df.filter(in_dates(self.date_column, dates))

    def latest_date(self) -> date | None:
        """Return the maximum ``trade_date``, computed in the database, or None if the table is empty or missing."""
        db_schema = self.database.schema_of(self.name)
        if db_schema is None:
            return None
        date_col = self.database.quoted(
            match_columns(db_schema.names, self.schema)[self.date_column]
        )
        max_date_df = self.database.query(
            f"SELECT MAX({date_col}) AS latest FROM {self.name}"
        )
        return max_date_df.selectExpr("CAST(latest AS DATE)").first()[0]

    def append(self, df: DataFrame) -> int:
        """Append ``df`` atomically and return the number of rows written."""
        db_schema = self.database.schema_of(self.name)
        return (
            self._write(df, *self._definition())
            if db_schema is None
            else self._write(df, db_schema)
        )

    def replace(self, df: DataFrame) -> int:
        """Overwrite the table with ``df`` and return the row count. Recreate the table only if it lacks a column."""
        db_schema = self.database.schema_of(self.name)
        if db_schema is None:
            return self.append(df)
        try:
            match_columns(db_schema.names, self.schema)
        except SchemaMismatchError:
            new_schema, *create_statements = self._definition()
            return self._write(
                df, new_schema, f"DROP TABLE {self.name}", *create_statements
            )
        return self._write(df, db_schema, f"DELETE FROM {self.name}")

    def _definition(self) -> tuple[StructType, str, str]:
        """Return the schema of a new table and the DDL statements that create it."""
        quote = self.database.quoted
        sql_types = {
            field.name: self.database.type_of(field.dataType) for field in self.schema
        } | {"shard": "INTEGER"}
        key_col = "ticker" if self.ticker_length else "ticker_digest"
        # Databases measure length in UTF-16 code units or bytes, and one character can take up to four.
        sql_types[key_col] = (
            f"VARCHAR({4 * self.ticker_length})" if self.ticker_length else "CHAR(64)"
        )
        column_defs = (
            f"{quote(name)} {sql_type}{' NOT NULL' * (name in (*KEY, key_col))}"
            for name, sql_type in sql_types.items()
        )
        return (
            StructType(
                [
                    *self.schema,
                    *(
                        _HELPER_SCHEMA[name]
                        for name in _HELPER_COLUMN_EXPRS
                        if name in sql_types
                    ),
                ]
            ),
            f"CREATE TABLE {self.name} ({', '.join(column_defs)}, PRIMARY KEY ({quote(self.date_column, key_col)}))",
            f"CREATE INDEX {self.name}_by_shard ON {self.name} ({quote('shard')})",
        )

    def _write(
        self, df: DataFrame, db_schema: StructType, *setup_statements: str
    ) -> int:
        """Run ``setup_statements`` and insert ``df`` in one transaction. ``db_schema`` is the target table's schema."""
        column_mapping = match_columns(db_schema.names, self.schema)
        helper_cols = {
            name: F.expr(expr)
            for name, expr in _HELPER_COLUMN_EXPRS.items()
            if name in db_schema.names
        }
        target_cols = self.database.quoted(*column_mapping.values(), *helper_cols)
        date_expr = F.col(self.date_column).cast(
            db_schema[column_mapping[self.date_column]].dataType
        )
        output_df = (
            conform_to_schema(df, self.schema)
            .withColumns(helper_cols)
            .withColumn(self.date_column, date_expr)
        )
        with cached(output_df.repartition(self.connections, *KEY)) as partitioned_df:
            count = partitioned_df.count()
            if count or setup_statements:
                with self._staged(partitioned_df, count) as staging_table:
                    select_sql = f"SELECT {self.database.quoted(*partitioned_df.columns)} FROM {staging_table}"
                    self.database.execute(
                        *setup_statements,
                        f"INSERT INTO {self.name} ({target_cols}) {select_sql}",
                    )
        return count

    @contextmanager
    def _staged(self, df: DataFrame, count: int) -> Iterator[str]:
        staging_table = f"{self.name}_{uuid.uuid4().hex[:12]}"
        try:
            for _ in range(_MAX_STAGING_ATTEMPTS):
                self._save(df, staging_table, "overwrite")
                if (
                    self.database.query(
                        f"SELECT COUNT(*) AS staged FROM {staging_table}"
                    ).first()[0]
                    == count
                ):
                    break
            else:
                raise RuntimeError(
                    f"Retried tasks kept repeating rows meant for {self.name}; it was left unchanged."
                )
            yield staging_table
        finally:
            if self.database.schema_of(staging_table) is not None:
                self.database.execute(f"DROP TABLE {staging_table}")

    def _save(self, df: DataFrame, table: str, mode: str) -> None:
        writer = (
            df.write.format("jdbc")
            .option("batchsize", 10_000)
            .options(**self.database.options)
        )
        writer.save(mode=mode, dbtable=table)

    def _shard_ranges(self) -> list[str]:
        boundaries = [
            str(_NUM_SHARDS * i // self.connections) for i in range(1, self.connections)
        ]
        return _build_range_predicates(self.database.quoted("shard"), boundaries)

    def _date_ranges(self, db_schema: StructType) -> list[str]:
        """Build predicates that split an unsharded table into roughly equal partitions and cover rows added later.

        Consecutive dates are grouped into ranges. A range with more rows than the per-connection target
        is split further into buckets by the modulo of an integer column, if the table has one.
        """
        date_field = db_schema[
            match_columns(db_schema.names, self.schema)[self.date_column]
        ]
        date_col = self.database.quoted(date_field.name)
        counts_df = self.database.query(
            f"SELECT {date_col} AS dated, COUNT(*) AS held FROM {self.name} GROUP BY {date_col}"
        )
        date_counts = sorted(
            aggregate(
                counts_df.dropna(), ["CAST(dated AS DATE)"], "CAST(sum(held) AS BIGINT)"
            ).collect()
        )
        target_size = sum(row_count for _, row_count in date_counts) / self.connections

        boundaries, range_sizes = [], [0]
        for day, row_count in date_counts:
            if range_sizes[-1] and range_sizes[-1] + row_count > target_size / 2:
                boundaries.append(
                    f"{{d '{day}'}}"
                    if isinstance(date_field.dataType, DateType)
                    else f"{{ts '{day} 00:00:00'}}"
                )
                range_sizes.append(0)
            range_sizes[-1] += row_count
        bucket_col = next(
            (
                self.database.quoted(f.name)
                for f in db_schema
                if isinstance(f.dataType, IntegralType)
            ),
            None,
        )
        splits = []
        for date_predicate, row_count in zip(
            _build_range_predicates(date_col, boundaries), range_sizes
        ):
            num_buckets = (
                ceil(row_count / target_size)
                if bucket_col and row_count > target_size
                else 1
            )
            # Take the value modulo a prime first so that round-lot volumes don't skew the buckets.
            bucket_expr = (
                f"{{fn MOD({{fn ABS({{fn MOD({bucket_col}, 1021)}})}}, {num_buckets})}}"
            )
            splits += [
                (row_count / num_buckets, f"{date_predicate} AND {predicate}")
                for predicate in _build_range_predicates(
                    bucket_expr, [*map(str, range(1, num_buckets))]
                )
            ]
        return _balance_predicates(splits, self.connections)


def _build_range_predicates(expr: str, boundaries: list[str]) -> list[str]:
    """Split ``expr`` at the ascending ``boundaries`` into SQL predicates. Every value, even null, matches exactly one."""
    if not boundaries:
        return ["1 = 1"]
    inner_ranges = (
        f"{expr} >= {low} AND {expr} < {high}"
        for low, high in zip(boundaries, boundaries[1:])
    )
    return [
        f"({expr} < {boundaries[0]} OR {expr} IS NULL)",
        *inner_ranges,
        f"{expr} >= {boundaries[-1]}",
    ]


def _balance_predicates(splits: list[tuple[float, str]], count: int) -> list[str]:
    """Merge (row count, predicate) splits into at most ``count`` predicates, greedily filling the smallest partition."""
    partition_sizes = [0.0] * count
    partition_predicates = [[] for _ in range(count)]
    for row_count, predicate in sorted(splits, reverse=True):
        smallest_idx = partition_sizes.index(min(partition_sizes))
        partition_sizes[smallest_idx] += row_count
        partition_predicates[smallest_idx].append(f"({predicate})")
    return [
        " OR ".join(predicates) for predicates in partition_predicates if predicates
    ]
