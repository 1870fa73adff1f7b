"""Export to a relational database over JDBC."""

from __future__ import annotations

import logging
import re
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from datetime import date

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from isotherm.operators.frames import fingerprints, is_one_of

log = logging.getLogger(__name__)

SETTINGS_PREFIX = "spark.isotherm.jdbc."

# The SQLSTATE that Derby raises after successfully dropping a database.
_SQLSTATE_DROPPED = "08006"
_ALL_ROWS_PREDICATE = "1 = 1"


class ExportMismatchError(RuntimeError):
    """Raised when the rows loaded into the database do not match the source rows."""


@dataclass(frozen=True)
class Database:
    """A JDBC connection. `properties` holds the user, the password and any other JDBC options."""

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @classmethod
    def configured(cls, spark: SparkSession) -> Database | None:
        """Return the database configured by `spark.isotherm.jdbc.*`, or None if no URL is set.

        Options include `url`, `user` and `password`.
        """
        options = {
            key.removeprefix(SETTINGS_PREFIX): value
            for key, value in spark.conf.getAll.items()
            if key.startswith(SETTINGS_PREFIX)
        }
        url = options.pop("url", None)
        connections = int(options.pop("connections", cls.connections))
        return cls(url, options, connections) if url else None

    def export(
        self,
        df: DataFrame,
        table: str,
        date_column: str,
        changed_dates: Sequence[date | None] | None = None,
        max_attempts: int = 2,
    ) -> DataFrame:
        """Overwrite `table` with `df` and return a DataFrame that reads the exported rows back.

        If `changed_dates` lists the dates that differ from the last export, only those are
        replaced. A missing or empty table still gets a full load.

        Tasks commit independently, so a retry after executor loss can insert duplicates. Rows are
        therefore loaded into a staging table and reloaded on a checksum mismatch. Once verified,
        they replace the existing rows in a single transaction.
        """
        spark = df.sparkSession
        self._write(df.limit(0), table, "ignore")
        if (
            changed_dates is not None
            and self._read(spark, table, [_ALL_ROWS_PREDICATE]).isEmpty()
        ):
            changed_dates = None
        export_df = (
            df
            if changed_dates is None
            else df.filter(is_one_of(date_column, changed_dates))
        )
        expected = fingerprints(export_df, date_column)
        dialect = spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)
        quote = dialect.quoteIdentifier
        read_predicates = _build_partition_predicates(
            quote(date_column), list(expected), self.connections
        )
        delete_predicates = (
            [_ALL_ROWS_PREDICATE]
            if changed_dates is None
            else _build_partition_predicates(quote(date_column), changed_dates, 1)
        )

        with self._staging_table(df, table) as staging:
            for _ in range(max_attempts):
                self._load(export_df, staging)
                staged_df = self._read(spark, staging, read_predicates).to(df.schema)
                if fingerprints(staged_df, date_column) == expected:
                    self._swap(
                        spark, table, delete_predicates, staging, map(quote, df.columns)
                    )
                    return self._read(spark, table, read_predicates)
                log.warning(
                    "database table %s differs from the rows exported to it", staging
                )
        raise ExportMismatchError(
            f"{table} stays as it was: {max_attempts} loads differed from their rows"
        )

    @contextmanager
    def _staging_table(self, df: DataFrame, table: str) -> Iterator[str]:
        """Create a staging table with the schema of `df`, yield its name, and drop it on exit."""
        staging = f"{table}_{uuid.uuid4().hex[:12]}"
        self._write(df.limit(0), staging, "errorifexists")
        try:
            yield staging
        finally:
            self._transact(df.sparkSession, [f"DROP TABLE {staging}"])

    def _load(self, df: DataFrame, staging: str) -> None:
        self._write(df, staging, "overwrite")

    def _swap(
        self,
        spark: SparkSession,
        table: str,
        predicates: list[str],
        staging: str,
        columns: Iterable[str],
    ) -> None:
        """Replace rows matching any of `predicates` with staged rows, keeping indexes and grants."""
        column_list = ", ".join(columns)
        deletes = [f"DELETE FROM {table} WHERE {predicate}" for predicate in predicates]
        insert = (
            f"INSERT INTO {table} ({column_list}) SELECT {column_list} FROM {staging}"
        )
        self._transact(spark, [*deletes, insert])

    def _transact(self, spark: SparkSession, statements: list[str]) -> None:
        java = spark._jvm.java
        jdbc_properties = java.util.Properties()
        jdbc_properties.putAll(dict(self.properties))
        with closing(
            java.sql.DriverManager.getConnection(self.url, jdbc_properties)
        ) as connection:
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    connection.createStatement().executeUpdate(statement)
            except BaseException:
                connection.rollback()
                raise
            connection.commit()

    def _write(self, df: DataFrame, table: str, mode: str) -> None:
        options = {
            "truncate": "true",
            "batchsize": "10000",
            "numPartitions": str(self.connections),
        }
        df.write.jdbc(self.url, table, mode, {**options, **self.properties})

    def _read(
        self, spark: SparkSession, table: str, partition_predicates: list[str]
    ) -> DataFrame:
        options = {
            "preferTimestampNTZ": "true",
            "fetchsize": "10000",
            **self.properties,
        }
        predicates = partition_predicates or [_ALL_ROWS_PREDICATE]
        return spark.read.jdbc(
            self.url, table, predicates=predicates, properties=options
        )


def _build_partition_predicates(
    column: str, dates: Sequence[date | None], num_partitions: int
) -> list[str]:
    """Build SQL predicates that distribute `dates` round-robin, so date gaps do not cause skew.

    A null date gets its own predicate.
    """
    literals = [f"{{d '{day}'}}" for day in sorted(filter(None, dates))]
    buckets = (
        ", ".join(literals[i::num_partitions])
        for i in range(min(num_partitions, len(literals)))
    )
    return [f"{column} IN ({bucket})" for bucket in buckets] + [f"{column} IS NULL"] * (
        None in dates
    )


@contextmanager
def configured_or_in_process(spark: SparkSession) -> Iterator[Database]:
    """Yield the configured database, or fall back to an in-memory one that is dropped on exit.

    The fallback is the embedded Derby bundled with Spark. It does not listen on a port, so it only
    works in local mode, where tasks run in the same process.
    """
    configured_db = Database.configured(spark)
    if configured_db:
        yield configured_db
        return
    if not re.fullmatch(r"local(\[.*])?", spark.sparkContext.master):
        raise ValueError(
            f"set {SETTINGS_PREFIX}url to a database that all executors can reach"
        )
    java = spark._jvm.java
    java.lang.System.setProperty(
        "derby.stream.error.method", "java.io.Writer.nullWriter"
    )
    url = f"jdbc:derby:memory:isotherm_{uuid.uuid4().hex}"
    java.sql.DriverManager.getConnection(f"{url};create=true").close()
    try:
        yield Database(url)
    finally:
        try:
            java.sql.DriverManager.getConnection(f"{url};drop=true")
        except Py4JJavaError as error:
            if error.java_exception.getSQLState() != _SQLSTATE_DROPPED:
                raise
