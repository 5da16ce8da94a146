"""Transactions and catalog lookups, which Spark's JDBC reader and writer don't provide."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.types import DataType, StructType

# SQLSTATE class for integrity constraint violations.
_CONSTRAINT_VIOLATION_SQLSTATE = "23"


class KeyViolationError(RuntimeError):
    """The database rejected a write because of a null or duplicate key, and the write was rolled back."""


class Database:
    """A database configured by Spark JDBC ``options``, such as ``url``, ``driver`` and ``user``.

    Table names are unqualified and resolve in the connection's default schema.
    """

    def __init__(self, spark: SparkSession, options: Mapping[str, str]):
        self.spark = spark
        self.options = {name: str(value) for name, value in options.items()}
        self._helpers = spark._jvm.org.apache.spark.sql.execution.datasources.jdbc
        self._dialect = spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(
            self.options["url"]
        )
        if "driver" in self.options:
            # DriverManager can't see a driver supplied with --jars until Spark has registered it.
            self._helpers.DriverRegistry.register(self.options["driver"])

    def quoted(self, *columns: str) -> str:
        """Return the column names as a comma-separated list, quoted for the database's SQL dialect."""
        return ", ".join(map(self._dialect.quoteIdentifier, columns))

    def type_of(self, data_type: DataType) -> str:
        """Return the database column type that Spark maps ``data_type`` to."""
        java_type = self.spark._jsparkSession.parseDataType(data_type.json())
        return self._helpers.JdbcUtils.getJdbcType(
            java_type, self._dialect
        ).databaseTypeDefinition()

    def reader(self) -> DataFrameReader:
        """Return a configured JDBC reader; the caller supplies the table or query."""
        return (
            self.spark.read.format("jdbc")
            .option("fetchsize", 10_000)
            .options(**self.options)
        )

    def query(self, sql: str) -> DataFrame:
        """Push a query down to the database and return its result."""
        return self.reader().load(query=sql)

    def schema_of(self, table: str) -> StructType | None:
        """Return the table's schema, or None if the table doesn't exist."""
        with self._connection() as connection:
            metadata = connection.getMetaData()
            if metadata.storesUpperCaseIdentifiers():
                table = table.upper()
            elif metadata.storesLowerCaseIdentifiers():
                table = table.lower()
            exists = metadata.getTables(
                connection.getCatalog(), connection.getSchema(), table, None
            ).next()
        return self.reader().load(dbtable=table).schema if exists else None

    def execute(self, *statements: str) -> None:
        """Run the statements in one transaction."""
        with self._connection() as connection:
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    connection.createStatement().execute(statement)
                connection.commit()
            except Exception as error:
                connection.rollback()
                if self._breaks_constraint(error):
                    raise KeyViolationError(
                        error.java_exception.getMessage()
                    ) from error
                raise

    def _breaks_constraint(self, error: Exception) -> bool:
        sql_exception_class = self.spark._jvm.java.lang.Class.forName(
            "java.sql.SQLException"
        )
        if not isinstance(error, Py4JJavaError) or not sql_exception_class.isInstance(
            error.java_exception
        ):
            return False
        return (error.java_exception.getSQLState() or "").startswith(
            _CONSTRAINT_VIOLATION_SQLSTATE
        )

    @contextmanager
    def _connection(self) -> Iterator:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for option, value in self.options.items():
            properties.setProperty(option, value)
        connection = java.sql.DriverManager.getConnection(
            self.options["url"], properties
        )
        try:
            yield connection
        finally:
            connection.close()
