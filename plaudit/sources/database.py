"""JDBC reads and writes for the result tables in a relational database.

Spark's JDBC writer only supports inserts. To upsert, executors write to a staging table in
parallel, and a single SQL statement then applies the staged rows to the target table atomically.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager, suppress
from dataclasses import dataclass

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, reflect, timestamp_micros, unix_micros
from pyspark.sql.types import StructField

from plaudit import schemas
from plaudit.sources.tables import TableSpec

_SQL_TYPES = {
    "bigint": "BIGINT",
    "int": "INTEGER",
    "double": "DOUBLE PRECISION",
    "boolean": "BOOLEAN",
}
_FREE_TEXT_COLUMNS = ("body", "summary")
_COPY_ID = "copy_id"


@dataclass(frozen=True)
class Dialect:
    """Database-specific column types.

    If there is no time-zone-aware ``instant_type``, timestamps are stored as epoch microseconds,
    because local times are ambiguous when daylight saving time ends.
    """

    code_type: str
    text_type: str
    instant_type: str | None


DIALECTS = {
    "postgresql": Dialect("TEXT", "TEXT", "TIMESTAMP WITH TIME ZONE"),
    "derby": Dialect("VARCHAR(1024)", "CLOB", None),
}


class Database:
    """A JDBC database client. Tables without a declared key use their first column as the key.

    ``batch_size`` is the number of rows per insert batch, and ``batch_sizes`` overrides it by table
    name. ``connections`` limits the number of tasks that connect concurrently.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        properties: Mapping[str, str] | None = None,
        batch_size: int = 1_000,
        connections: int = 8,
        dialect: Dialect | None = None,
        batch_sizes: Mapping[str, int] | None = None,
    ) -> None:
        self.spark = spark
        self.url = url
        self.properties = dict(properties or {})
        self.batch_size = batch_size
        self.batch_sizes = dict(batch_sizes or {})
        self.connections = connections
        self.dialect = dialect or _infer_dialect(url)

    def create(self, spec: TableSpec) -> None:
        """Create the table if it does not exist."""
        if not self._exists(spec.name):
            self._create(
                spec.name,
                spec,
                f"PRIMARY KEY ({_quote_identifier(_get_key_column(spec))})",
            )

    def truncate(self, spec: TableSpec) -> None:
        self._execute(f"TRUNCATE TABLE {_quote_identifier(spec.name)}")

    def upsert(self, spec: TableSpec, df: DataFrame) -> None:
        """Upsert rows by key. Rows that share a key must be exact duplicates."""
        staging = f"{spec.name}_staged_{uuid.uuid4().hex[:12]}"
        self._create(
            staging, spec, f"{_quote_identifier(_COPY_ID)} {self.dialect.code_type}"
        )
        try:
            self._stage(staging, spec, df)
            self._drop_copies(staging, _get_key_column(spec))
            is_empty = not self._scalar(
                f"SELECT 1 FROM {_quote_identifier(spec.name)} FETCH FIRST ROW ONLY"
            )
            self._execute(
                (_build_insert_sql if is_empty else _build_merge_sql)(spec, staging)
            )
        finally:
            self._execute(f"DROP TABLE {_quote_identifier(staging)}")

    def read(self, spec: TableSpec) -> DataFrame:
        """Read the table in parallel, partitioned into key ranges with equal row counts."""
        df = self.spark.read.jdbc(
            self.url,
            _quote_identifier(spec.name),
            predicates=self._key_ranges(spec),
            properties={**self.properties, "fetchsize": str(self.batch_size)},
        )
        return df.withColumns(
            {name: timestamp_micros(name) for name in self._in_micros(spec)}
        )

    def _stage(self, staging: str, spec: TableSpec, df: DataFrame) -> None:
        staging_df = df.select(*spec.schema.names).withColumns(
            {name: unix_micros(name) for name in self._in_micros(spec)}
        )
        # Unlike Spark's uuid(), this generates different values when a task is retried.
        copy_id = reflect(lit("java.util.UUID"), lit("randomUUID"))
        batch_size = self.batch_sizes.get(spec.name, self.batch_size)
        write_options = {
            "batchsize": str(batch_size),
            "numPartitions": str(self.connections),
        }
        staging_df.withColumn(_COPY_ID, copy_id).write.jdbc(
            self.url,
            _quote_identifier(staging),
            "append",
            {**self.properties, **write_options},
        )

    def _drop_copies(self, staging: str, key: str) -> None:
        """Deduplicate the staging table by key.

        If an executor is lost after a task commits, the retried task stages the same rows again.
        """
        table = _quote_identifier(staging)
        key = _quote_identifier(key)
        copy_id = _quote_identifier(_COPY_ID)
        if self._scalar(f"SELECT COUNT(*) - COUNT(DISTINCT {key}) FROM {table}"):
            self._execute(
                f"CREATE INDEX {_quote_identifier(staging + '_key')} ON {table} ({key}, {copy_id})"
            )
            self._execute(
                f"DELETE FROM {table} WHERE EXISTS (SELECT 1 FROM {table} kept "
                f"WHERE kept.{key} = {table}.{key} AND kept.{copy_id} < {table}.{copy_id})"
            )

    def _key_ranges(self, spec: TableSpec) -> list[str]:
        """Build partition predicates by stepping through the key index at equal row offsets.

        Equal-width key ranges would produce skewed partitions.
        """
        table = _quote_identifier(spec.name)
        key = _quote_identifier(_get_key_column(spec))
        step = max(
            1,
            math.ceil(self._scalar(f"SELECT COUNT(*) FROM {table}") / self.connections),
        )
        predicates, lower_predicate = [], "1 = 1"
        for _ in range(self.connections - 1):
            boundary = self._scalar(
                f"SELECT {key} FROM {table} WHERE {lower_predicate} ORDER BY {key} "
                f"OFFSET {step} ROWS FETCH NEXT 1 ROWS ONLY"
            )
            if boundary is None:
                break
            predicates.append(
                f"{lower_predicate} AND {key} < {_to_sql_literal(boundary)}"
            )
            lower_predicate = f"{key} >= {_to_sql_literal(boundary)}"
        return [*predicates, lower_predicate]

    def _in_micros(self, spec: TableSpec) -> list[str]:
        if self.dialect.instant_type is not None:
            return []
        return [
            column.name
            for column in spec.schema
            if column.dataType == schemas.TIMESTAMP
        ]

    def _create(self, name: str, spec: TableSpec, extra_definition: str) -> None:
        definitions = [*map(self._column_definition, spec.schema), extra_definition]
        self._execute(
            f"CREATE TABLE {_quote_identifier(name)} ({', '.join(definitions)})"
        )

    def _column_definition(self, column: StructField) -> str:
        if column.dataType == schemas.TIMESTAMP:
            sql_type = self.dialect.instant_type or "BIGINT"
        elif column.dataType == schemas.STRING:
            is_free_text = column.name in _FREE_TEXT_COLUMNS
            sql_type = (
                self.dialect.text_type if is_free_text else self.dialect.code_type
            )
        else:
            sql_type = _SQL_TYPES[column.dataType.simpleString()]
        return f"{_quote_identifier(column.name)} {sql_type}{'' if column.nullable else ' NOT NULL'}"

    @contextmanager
    def _connection(self) -> Iterator[JavaObject]:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        with closing(
            java.sql.DriverManager.getConnection(self.url, properties)
        ) as connection:
            yield connection

    def _execute(self, sql: str) -> None:
        with self._connection() as connection, closing(
            connection.createStatement()
        ) as statement:
            statement.executeUpdate(sql)

    def _scalar(self, sql: str) -> int | str | None:
        with self._connection() as connection, closing(
            connection.createStatement()
        ) as statement:
            result = statement.executeQuery(sql)
            return result.getObject(1) if result.next() else None

    def _exists(self, name: str) -> bool:
        with self._connection() as connection:
            tables = connection.getMetaData().getTables(
                None, connection.getSchema(), name, None
            )
            with closing(tables):
                return any(
                    tables.getString("TABLE_NAME") == name
                    for _ in iter(tables.next, False)
                )


@contextmanager
def in_process_database(spark: SparkSession) -> Iterator[Database]:
    """Yield a temporary in-memory Derby database in Spark's JVM, for local use without a server."""
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError(
            "executors cannot reach an in-process database; pass a Database instead"
        )
    system = spark._jvm.java.lang.System
    # Prevent Derby from writing a log file to the working directory.
    system.getProperties().putIfAbsent(
        "derby.stream.error.method", "java.io.Writer.nullWriter"
    )
    url = f"jdbc:derby:memory:plaudit_{uuid.uuid4().hex}"
    connect = spark._jvm.java.sql.DriverManager.getConnection
    connect(f"{url};create=true").close()
    try:
        yield Database(spark, url)
    finally:
        # Derby signals a successful drop by throwing an exception.
        with suppress(Py4JJavaError):
            connect(f"{url};drop=true")


def _infer_dialect(url: str) -> Dialect:
    for name, dialect in DIALECTS.items():
        if url.startswith(f"jdbc:{name}:"):
            return dialect
    raise ValueError(
        f"pass a Dialect for a database other than {' or '.join(DIALECTS)}"
    )


def _get_key_column(spec: TableSpec) -> str:
    return spec.key or spec.schema.names[0]


def _quote_identifier(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


def _to_sql_literal(value: int | str) -> str:
    return (
        "'" + value.replace("'", "''") + "'" if isinstance(value, str) else str(value)
    )


def _format_columns(template: str, names: Sequence[str]) -> str:
    return ", ".join(template.format(_quote_identifier(name)) for name in names)


def _build_insert_sql(spec: TableSpec, staging: str) -> str:
    column_list = _format_columns("{0}", spec.schema.names)
    return f"INSERT INTO {_quote_identifier(spec.name)} ({column_list}) SELECT {column_list} FROM {_quote_identifier(staging)}"


def _build_merge_sql(spec: TableSpec, staging: str) -> str:
    key = _get_key_column(spec)
    columns = spec.schema.names
    update_columns = [
        name for name in columns if name != key and name not in spec.insert_only
    ]
    return (
        f"MERGE INTO {_quote_identifier(spec.name)} stored USING {_quote_identifier(staging)} staged "
        f"ON stored.{_quote_identifier(key)} = staged.{_quote_identifier(key)} "
        f"WHEN MATCHED THEN UPDATE SET {_format_columns('{0} = staged.{0}', update_columns)} "
        f"WHEN NOT MATCHED THEN INSERT ({_format_columns('{0}', columns)}) "
        f"VALUES ({_format_columns('staged.{0}', columns)})"
    )
