"""Parallel JDBC reads and writes for relational database tables.

Writes are atomic: executors insert into a staging table, which is then published in a single
transaction. Readers never see partial data, and a failed write leaves the target unchanged.

Reads are range-partitioned on an index, one range per connection, so each row is scanned once.
Tables with an integer primary key are partitioned on that key. Other tables and query results
are first copied server-side into a staging table with a row number column.
"""

import logging
import uuid
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager, suppress
from dataclasses import dataclass, field
from itertools import pairwise

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructType

from shelfmargin.scratch import materialize, materialize_with_metrics
from shelfmargin.session import is_local
from shelfmargin.sources.dialects import Dialect, identifier, identifiers, key_at_least
from shelfmargin.sources.store import (
    NoSuchTableError,
    TableExistsError,
    align_to_schema,
)

log = logging.getLogger(__name__)

_SETTINGS_PREFIX = "spark.shelfmargin.jdbc."
_MAX_STAGING_ATTEMPTS = 3
_USER_TABLE_TYPES = ("TABLE", "PARTITIONED TABLE", "VIEW")
_ROW_NUMBER_COLUMN = "staged_row_number"
# Summed to count rows, because COUNT(*) is a 32-bit integer in some databases.
_BIGINT_ONE = "CAST(1 AS BIGINT)"


@dataclass(frozen=True)
class DatabaseSettings:
    """JDBC settings. Without a user, the URL must set up authentication (e.g. integrated security)."""

    url: str = field(repr=False)
    user: str | None = None
    password: str | None = field(default=None, repr=False)
    batch_size: int = 10_000
    connections: int = 8

    @classmethod
    def from_session(cls, spark: SparkSession) -> "DatabaseSettings | None":
        """The settings under ``spark.shelfmargin.jdbc.``, or None if they name no ``url``."""

        def get_setting(name: str) -> str | None:
            return spark.conf.get(_SETTINGS_PREFIX + name, None)

        if not get_setting("url"):
            return None
        return cls(
            url=get_setting("url"),
            user=get_setting("user"),
            password=get_setting("password"),
            batch_size=int(get_setting("batchSize") or cls.batch_size),
            connections=int(get_setting("connections") or cls.connections),
        )

    @property
    def login(self) -> dict[str, str]:
        credentials = {"user": self.user, "password": self.password}
        return {name: value for name, value in credentials.items() if value is not None}


class Database:
    """JDBC table store for the connection's default schema. Table and column names keep their case."""

    def __init__(self, spark: SparkSession, settings: DatabaseSettings):
        """Test the connection, so that a job fails fast before computing results it cannot write."""
        self.spark = spark
        self.settings = settings
        self._dialect = Dialect.for_url(settings.url)
        try:
            self._connect().close()
        except Py4JJavaError as error:
            reason = str(error.java_exception.getMessage()).replace(
                settings.url, "the URL"
            )
            raise ConnectionError(
                f"Could not connect to the database: {reason}"
            ) from None

    @classmethod
    def from_session(cls, spark: SparkSession) -> "Database":
        settings = DatabaseSettings.from_session(spark)
        if settings is None:
            raise ConnectionError(
                f"Set {_SETTINGS_PREFIX}url to a database that executors can reach"
            )
        return cls(spark, settings)

    def tables(self) -> list[str]:
        """List table and view names, excluding system tables."""
        table_rows = self._catalog(
            "getTables", [None, None], "TABLE_NAME", "TABLE_TYPE"
        )
        return sorted(
            name for name, table_type in table_rows if table_type in _USER_TABLE_TYPES
        )

    def exists(self, table: str) -> bool:
        return table in self.tables()

    def schema(self, table: str) -> StructType:
        if not self.exists(table):
            raise NoSuchTableError(table, "the database")
        return self._scan(identifier(table)).schema

    def read(self, table: str) -> DataFrame:
        """Read a whole table."""
        schema = self.schema(table)
        key_rows = self._catalog("getPrimaryKeys", [table], "KEY_SEQ", "COLUMN_NAME")
        keys = [name for _, name in sorted(key_rows, key=lambda row: int(row[0]))]
        if keys and all(isinstance(schema[key].dataType, IntegralType) for key in keys):
            return self._read_by_ranges(table, keys)
        return self._read_numbered_copy(identifier(table))

    def query(self, sql: str) -> DataFrame:
        """Read the result of a query, which the database evaluates once."""
        return self._read_numbered_copy(f"({sql}) AS result")

    def preview(self, table: str, rows: int = 5) -> DataFrame:
        """Return up to ``rows`` arbitrary rows from a table."""
        limit_sql = self._dialect.first_rows.format(table=identifier(table), count=rows)
        names = self.schema(table).names
        return self._scan(f"({limit_sql}) AS preview").toDF(*names)

    def count_values(self, table: str) -> DataFrame:
        """Return one row with the row count and per-column non-null counts, computed server-side."""
        names = self.schema(table).names
        indicators = [
            _BIGINT_ONE,
            *(
                f"CASE WHEN {identifier(n)} IS NULL THEN 0 ELSE {_BIGINT_ONE} END"
                for n in names
            ),
        ]
        sums = ", ".join(
            f"SUM({indicator}) AS n{i}" for i, indicator in enumerate(indicators)
        )
        return self._scan(f"(SELECT {sums} FROM {identifier(table)}) AS counted")

    def create(self, table: str, rows: DataFrame) -> None:
        """Create a table from a DataFrame, raising ``TableExistsError`` if it already exists."""
        if self.exists(table):
            raise TableExistsError(table)
        with self._staged(rows) as staging_table:
            self.execute(self._dialect.rename_table(staging_table, table))

    def replace(
        self,
        table: str,
        rows: DataFrame,
        primary_key: Sequence[str] = (),
        text_length: int | None = None,
    ) -> None:
        """Create or overwrite a table. ``text_length`` is measured in code points."""
        with self._staged(rows, primary_key, text_length) as staging_table:
            if primary_key:
                constraint = f"PRIMARY KEY ({identifiers(primary_key)})"
                self.execute(
                    f"ALTER TABLE {identifier(staging_table)} ADD {constraint}"
                )
            drop_statements = (
                [f"DROP TABLE {identifier(table)}"] if self.exists(table) else []
            )
            self.execute(
                *drop_statements, self._dialect.rename_table(staging_table, table)
            )

    def append(self, table: str, rows: DataFrame) -> None:
        """Append rows, matching columns by name."""
        rows = align_to_schema(rows, self._scan(identifier(table)).schema)
        columns = identifiers(rows.columns)
        with self._staged(rows) as staging_table:
            self.execute(
                f"INSERT INTO {identifier(table)} ({columns}) "
                f"SELECT {columns} FROM {identifier(staging_table)}"
            )

    def execute(self, *statements: str) -> None:
        """Execute statements in a single transaction."""
        with closing(self._connect()) as connection:
            connection.setAutoCommit(False)
            try:
                with closing(connection.createStatement()) as cursor:
                    for statement in statements:
                        cursor.execute(statement)
                connection.commit()
            except Py4JJavaError:
                connection.rollback()
                raise

    @contextmanager
    def _staged(
        self,
        rows: DataFrame,
        not_null_columns: Sequence[str] = (),
        text_length: int | None = None,
    ) -> Iterator[str]:
        """Write each row exactly once to a new staging table and yield its name.

        Tasks commit independently. If an executor is lost just after a commit, the retried task
        inserts duplicates. A row count check detects this, and the table is cleared and reloaded.
        """
        rows, metrics = materialize_with_metrics(rows, rows=F.count("*"))
        table = f"staging_{uuid.uuid4().hex}"
        self.execute(
            self._dialect.create_table(
                table, rows.schema, not_null_columns, text_length
            )
        )
        try:
            for _ in range(_MAX_STAGING_ATTEMPTS):
                self._insert(table, rows)
                staged_count = self._count(table)
                if staged_count == metrics["rows"]:
                    break
                log.warning(
                    "Staged %s rows instead of %s; starting over",
                    staged_count,
                    metrics["rows"],
                )
                self.execute(f"DELETE FROM {identifier(table)}")
            else:
                raise RuntimeError(
                    f"The staged rows were miscounted {_MAX_STAGING_ATTEMPTS} times"
                )
            yield table
        finally:
            if self.exists(table):
                self.execute(f"DROP TABLE {identifier(table)}")

    def _insert(self, table: str, rows: DataFrame) -> None:
        rows.write.format("jdbc").mode("append").options(
            url=self.settings.url,
            dbtable=identifier(table),
            batchsize=self.settings.batch_size,
            numPartitions=self.settings.connections,
            isolationLevel="READ_COMMITTED",
            **self.settings.login,
        ).save()

    def _count(self, table: str) -> int:
        (count,) = self._first_numbers(
            f"SELECT SUM({_BIGINT_ONE}) FROM {identifier(table)}", 1
        )
        return count

    def _read_by_ranges(self, table: str, keys: list[str]) -> DataFrame:
        """Read equal-sized key ranges; a skewed leading key column is split on the next column."""
        row_count = self._count(table)
        num_partitions = self.settings.connections
        columns = identifiers(keys)
        sorted_keys_sql = (
            f"SELECT {columns} FROM {identifier(table)} ORDER BY {columns}"
        )
        boundaries = [
            self._first_numbers(
                f"{sorted_keys_sql} OFFSET {offset} ROWS FETCH NEXT 1 ROWS ONLY",
                len(keys),
            )
            for offset in {
                row_count * i // num_partitions for i in range(num_partitions)
            }
            - {0}
        ]
        lower_bounds = [
            "1 = 1",
            *(key_at_least(keys, key) for key in sorted(boundaries) if key),
            "1 = 0",
        ]
        predicates = [
            f"({low}) AND NOT ({high})" for low, high in pairwise(lower_bounds)
        ]
        return self._scan(identifier(table), predicates)

    def _read_numbered_copy(self, relation: str) -> DataFrame:
        source_df = self._scan(relation)
        staging_table = f"staging_{uuid.uuid4().hex}"
        try:
            self.execute(
                self._dialect.create_table(
                    staging_table, source_df.schema, row_number=_ROW_NUMBER_COLUMN
                )
            )
        except (Py4JJavaError, TypeError) as error:
            # Fall back to a single-connection read for read-only users or unsupported column types.
            log.warning(
                "No staging table, so one connection reads all rows: %.200s", error
            )
            return materialize(source_df)
        try:
            columns = identifiers(source_df.columns)
            self.execute(
                f"INSERT INTO {identifier(staging_table)} ({columns}) SELECT * FROM {relation}"
            )
            return materialize(
                self._read_by_ranges(staging_table, [_ROW_NUMBER_COLUMN]).drop(
                    _ROW_NUMBER_COLUMN
                )
            )
        finally:
            self.execute(f"DROP TABLE {identifier(staging_table)}")

    def _first_numbers(self, sql: str, num_columns: int) -> list[int]:
        """Return a query's first row as integers (null as 0), or an empty list if it has no rows."""
        with closing(self._connect()) as connection:
            result_set = connection.createStatement().executeQuery(sql)
            return (
                [result_set.getLong(i + 1) for i in range(num_columns)]
                if result_set.next()
                else []
            )

    def _catalog(self, method_name: str, args: list, *columns: str) -> list[list[str]]:
        """Call a ``DatabaseMetaData`` method for the default schema and return the given columns."""
        with closing(self._connect()) as connection:
            namespace = connection.getCatalog(), connection.getSchema()
            result_set = getattr(connection.getMetaData(), method_name)(
                *namespace, *args
            )
            return [
                list(map(result_set.getString, columns))
                for _ in iter(result_set.next, False)
            ]

    def _scan(self, relation: str, predicates: list[str] | None = None) -> DataFrame:
        options = {
            "fetchsize": str(self.settings.batch_size),
            "preferTimestampNTZ": "true",
        }
        return self.spark.read.jdbc(
            self.settings.url,
            relation,
            predicates=predicates,
            properties=options | self.settings.login,
        )

    def _connect(self):
        properties = self.spark._jvm.java.util.Properties()
        for name, value in self.settings.login.items():
            properties.setProperty(name, value)
        return self.spark._jvm.java.sql.DriverManager.getConnection(
            self.settings.url, properties
        )


@contextmanager
def session_database(spark: SparkSession) -> Iterator[Database]:
    """Yield the database configured in the Spark session.

    In local mode with no JDBC settings, fall back to an in-memory Derby database. It opens no
    port, is visible only to this process and is dropped on exit.
    """
    if DatabaseSettings.from_session(spark) or not is_local(spark):
        yield Database.from_session(spark)
        return

    # Prevent Derby from writing a log file to the working directory.
    spark._jvm.java.lang.System.getProperties().putIfAbsent(
        "derby.stream.error.method", "java.io.Writer.nullWriter"
    )
    url = f"jdbc:derby:memory:shelfmargin_{uuid.uuid4().hex}"
    connect = spark._jvm.java.sql.DriverManager.getConnection
    connect(f"{url};create=true").close()
    try:
        yield Database(spark, DatabaseSettings(url))
    finally:
        # Derby reports a successful drop as an exception.
        with suppress(Py4JJavaError):
            connect(f"{url};drop=true")
