"""Read and write relational databases over JDBC. The JDBC driver jar must be on Spark's classpath."""

import uuid
from collections.abc import Mapping, Sequence
from contextlib import closing
from dataclasses import dataclass, field
from datetime import datetime
from typing import Any

from pyspark.sql import (
    Column,
    DataFrame,
    DataFrameReader,
    DataFrameWriter,
    SparkSession,
)
from pyspark.sql.functions import expr

from granary.sources.fallible import SOURCE_ERRORS
from granary.sources.key_splits import build_partition_predicates, to_sql_literal

FETCH_SIZE = 10_000
INSERT_BATCH_SIZE = 10_000

# Column type for string keys in tables created here. Not every database can compare or index unbounded text.
TEXT_KEY_TYPE = "VARCHAR(450)"


def run_parameterized_query(
    spark: SparkSession,
    text: str,
    tables: Mapping[str, DataFrame],
    parameters: Mapping[str, Any],
) -> DataFrame:
    """Run a Spark SQL query over named tables, binding each ``:name`` parameter. Unbound parameters raise an error.

    Values are never interpreted as SQL. Tables are scoped to this query, and naive datetimes bind as TIMESTAMP_NTZ.
    """

    def to_bind_value(value: Any) -> Any:
        is_naive_datetime = isinstance(value, datetime) and value.tzinfo is None
        return (
            expr(f"TIMESTAMP_NTZ '{value.isoformat()}'") if is_naive_datetime else value
        )

    query = text.strip().removesuffix(";")
    if tables:
        if not all(map(str.isidentifier, tables)):
            raise ValueError(
                f"Tables need plain names, unlike some of {', '.join(tables)}"
            )
        ctes = ", ".join(
            f"`{name}` AS (SELECT * FROM {{table_{name}}})" for name in tables
        )
        query = (
            "WITH " + ctes + " (" + query.replace("{", "{{").replace("}", "}}") + "\n)"
        )
    bind_values = {name: to_bind_value(value) for name, value in parameters.items()}
    return spark.sql(
        query, bind_values, **{f"table_{name}": df for name, df in tables.items()}
    )


@dataclass(frozen=True)
class Database:
    """A JDBC URL and connection properties such as ``user`` and ``password``. Both fields are omitted from ``repr``."""

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)

    def query(self, spark: SparkSession, sql: str) -> DataFrame:
        """Push a static query down to the database and read the result over a single connection."""
        return self._reader(spark).option("query", sql).load()

    def table(
        self,
        spark: SparkSession,
        name: str,
        split_by: str | None = None,
        connections: int = 8,
        where: str = "1 = 1",
    ) -> DataFrame:
        """Read a table. Spark pushes subsequent projections and filters down to the database.

        If ``split_by`` names a numeric, date or timestamp column, the read is partitioned across connections at that
        column's quantiles. Every row falls in exactly one partition, including nulls. ``where`` is a predicate in the
        database's SQL dialect, applied before partitioning.
        """
        predicates = [where]
        if split_by:
            column = (
                self._quoted(spark, split_by)
                if split_by in self.table(spark, name).columns
                else split_by
            )
            predicates = build_partition_predicates(
                lambda sql: self.query(spark, sql).collect(),
                name,
                column,
                connections,
                where,
            )
        return self._reader(spark).jdbc(self.url, name, predicates=predicates)

    def window(
        self,
        spark: SparkSession,
        name: str,
        time_column: str,
        start: datetime | None,
        end: datetime | None,
        connections: int = 8,
    ) -> DataFrame:
        """Read rows in ``[start, end]``, partitioned by time. Null timestamps are included if ``start`` is None."""
        column = self._quoted(spark, time_column)
        end_predicate = f"{column} <= {to_sql_literal(end)}" if end else "1 = 1"
        where = (
            f"{column} >= {to_sql_literal(start)} AND {end_predicate}"
            if start
            else f"{column} IS NULL OR {end_predicate}"
        )
        return self.table(spark, name, time_column, connections, where)

    def sql(
        self,
        spark: SparkSession,
        text: str,
        tables: Sequence[str],
        parameters: Mapping[str, Any] | None = None,
        split_by: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Call :func:`run_parameterized_query` on database tables, each partitioned by its ``split_by`` column."""
        sources = {
            name: self.table(spark, name, (split_by or {}).get(name)) for name in tables
        }
        return run_parameterized_query(spark, text, sources, parameters or {})

    def write(
        self, df: DataFrame, name: str, truncate: bool = False, connections: int = 8
    ) -> None:
        """Bulk-insert rows, truncating the table first if ``truncate`` is set (e.g. for a staging table)."""
        self._writer(df, name, connections).option("truncate", True).save(
            mode="overwrite" if truncate else "append"
        )

    def upsert(
        self,
        df: DataFrame,
        name: str,
        keys: Sequence[str],
        insert_only_columns: Sequence[str] = (),
        connections: int = 8,
    ) -> None:
        """Upsert rows on ``keys``, never updating ``insert_only_columns``. Creates the table if it does not exist.

        ``df`` must have one row per key. It is bulk-inserted into a temporary staging table and applied with a single
        atomic, standard SQL ``MERGE``, so a failed call is safe to retry.
        """
        spark = df.sparkSession
        staging_table = f"STAGE_{uuid.uuid4().hex[:24].upper()}"
        quoted_columns = {column: self._quoted(spark, column) for column in df.columns}
        merge_condition = " AND ".join(
            f"t.{quoted_columns[key]} = s.{quoted_columns[key]}" for key in keys
        )
        updates = ", ".join(
            f"{quoted} = s.{quoted}"
            for column, quoted in quoted_columns.items()
            if column not in (*keys, *insert_only_columns)
        )
        merge_sql = (
            f"MERGE INTO {name} t USING {staging_table} s ON ({merge_condition})"
            + f" WHEN MATCHED THEN UPDATE SET {updates}" * bool(updates)
            + f" WHEN NOT MATCHED THEN INSERT ({', '.join(quoted_columns.values())})"
            + f" VALUES ({', '.join(f's.{quoted}' for quoted in quoted_columns.values())})"
        )
        if not self._has_table(spark, name):
            self._create(df, name, keys)
        self._create(df, staging_table, keys)
        try:
            self.write(df, staging_table, connections=connections)
            self.execute(spark, merge_sql)
        finally:
            self.execute(spark, f"DROP TABLE {staging_table}")

    def execute(self, spark: SparkSession, statement: str) -> None:
        """Execute and commit a DDL or DML statement. The session must already have read or written this database."""
        properties = spark._jvm.java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        with closing(
            spark._jvm.java.sql.DriverManager.getConnection(self.url, properties)
        ) as connection:
            connection.createStatement().execute(statement)

    def _has_table(self, spark: SparkSession, name: str) -> bool:
        try:
            return bool(self.table(spark, name).columns)
        except SOURCE_ERRORS:
            return False

    def _create(self, df: DataFrame, name: str, keys: Sequence[str]) -> None:
        """Create an empty table with the schema of ``df`` and a unique index on ``keys``.

        The index also prevents a retried task from staging duplicate rows.
        """
        spark = df.sparkSession
        writer = self._writer(df.limit(0), name, 1)
        if string_key_types := [
            f"`{key}` {TEXT_KEY_TYPE}"
            for key in keys
            if dict(df.dtypes)[key] == "string"
        ]:
            writer = writer.option(
                "createTableColumnTypes", ", ".join(string_key_types)
            )
        writer.save()
        key_list = ", ".join(self._quoted(spark, key) for key in keys)
        self.execute(
            spark,
            f"CREATE UNIQUE INDEX KEY_{uuid.uuid4().hex[:24].upper()} ON {name} ({key_list})",
        )

    def _quoted(self, spark: SparkSession, column: str) -> str:
        return (
            getattr(spark._jvm, "org.apache.spark.sql.jdbc.JdbcDialects")
            .get(self.url)
            .quoteIdentifier(column)
        )

    def _writer(self, df: DataFrame, name: str, connections: int) -> DataFrameWriter:
        options = {
            "batchsize": INSERT_BATCH_SIZE,
            "numPartitions": connections,
            **self.properties,
        }
        return df.write.format("jdbc").options(**options, url=self.url, dbtable=name)

    def _reader(self, spark: SparkSession) -> DataFrameReader:
        options = {
            "fetchsize": FETCH_SIZE,
            "preferTimestampNTZ": True,
            **self.properties,
        }
        return spark.read.format("jdbc").options(**options, url=self.url)


def as_database(database: Database | str) -> Database:
    """Wrap a JDBC URL in a :class:`Database`, or return an existing instance unchanged."""
    return Database(database) if isinstance(database, str) else database


def extract(
    source_df: DataFrame,
    columns: Sequence[str] | None = None,
    condition: Column | str | None = None,
    order: Sequence[Column | str] = (),
    limit: int | None = None,
) -> DataFrame:
    """Filter, sort, limit and project a table or document collection. Filters are pushed down to the source."""
    df = source_df if condition is None else source_df.filter(condition)
    df = df.orderBy(*order) if order else df
    df = df if limit is None else df.limit(limit)
    return df.select(*columns) if columns else df
