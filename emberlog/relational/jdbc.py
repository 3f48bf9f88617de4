"""A JDBC-backed table. Executors transfer the rows; the Spark driver only issues SQL statements."""

import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from emberlog.relational.definition import TableColumn, TableDefinition
from emberlog.relational.table import Table

_LOADS_TABLE = "emberlog_loads"
_LOADS_DEFINITION = TableDefinition(
    (
        TableColumn("table_name", "string", True, 255),
        TableColumn("load_name", "string", True, 255),
    ),
    primary_key=("table_name", "load_name"),
)
_PARTITION_COLUMN_TYPES = ("timestamp", "date", "bigint", "int")
_COLUMN_METADATA_FIELDS = (
    "TABLE_NAME",
    "COLUMN_NAME",
    "TYPE_NAME",
    "COLUMN_SIZE",
    "COLUMN_DEF",
    "IS_NULLABLE",
)


@dataclass(frozen=True)
class Dialect:
    """A database's identifier quoting and Spark-to-SQL type overrides.

    `staged_text` is the SQL type that Spark's JDBC writer uses for strings in this database, and
    `comparable_text` is a SQL template that converts such a value to a comparable type.
    """

    quote_mark: str
    staged_text: str
    types: dict[str, str]
    comparable_text: str = "{}"

    def quote(self, name: str) -> str:
        """Quote an identifier to preserve its case and prevent SQL injection."""
        return (
            self.quote_mark
            + name.replace(self.quote_mark, self.quote_mark * 2)
            + self.quote_mark
        )

    def column(self, column: TableColumn) -> str:
        """Build the DDL for a column."""
        dtype = self.types.get(column.dtype, column.dtype.upper())
        parts = [
            self.quote(column.name),
            f"VARCHAR({column.max_length})" if column.max_length else dtype,
        ]
        if column.default is not None:
            parts.append(f"DEFAULT {_quote_literal(column.default)}")
        if column.required:
            parts.append("NOT NULL")
        return " ".join(parts)

    def create_table(self, name: str, definition: TableDefinition) -> str:
        """Build a CREATE TABLE statement."""
        parts = [self.column(column) for column in definition.columns]
        if definition.primary_key:
            parts.append(
                f"PRIMARY KEY ({', '.join(map(self.quote, definition.primary_key))})"
            )
        return f"CREATE TABLE {self.quote(name)} ({', '.join(parts)})"


DIALECTS = {
    "derby": Dialect(
        '"',
        "CLOB",
        {
            "string": "VARCHAR(32672)",
            "binary": "BLOB",
            "float": "REAL",
            "timestamp_ntz": "TIMESTAMP",
        },
        "CAST({} AS VARCHAR(32672))",
    ),
    "mysql": Dialect(
        "`",
        "LONGTEXT",
        {
            "string": "TEXT",
            "binary": "BLOB",
            "timestamp": "DATETIME(3)",
            "timestamp_ntz": "DATETIME(3)",
        },
    ),
}


class JdbcTable(Table):
    """A table read using up to `connections` parallel connections and loaded through a staging table.

    Spark commits each task's rows separately, so a retried task can insert duplicates. Each load is
    therefore staged first, and committed to the target table only if its row count matches. The load
    name is recorded in the same transaction, which makes replays idempotent.
    """

    def __init__(self, spark: SparkSession, url: str, name: str, connections: int = 8):
        subprotocol = url.split(":")[1]
        if subprotocol not in DIALECTS:
            raise ValueError(f"no dialect for {subprotocol!r}; add one to DIALECTS")
        self.spark = spark
        self.url = url
        self.name = name
        self.connections = connections
        self.dialect = DIALECTS[subprotocol]

    def definition(self) -> TableDefinition | None:
        with self._transaction() as connection:
            metadata = connection.getMetaData()
            table_id = (connection.getCatalog(), connection.getSchema(), self.name)
            # getColumns treats the table name as a LIKE pattern, so it may match other tables too.
            column_rows = _fetch_rows(
                metadata.getColumns(*table_id, "%"), _COLUMN_METADATA_FIELDS
            )
            column_metadata = {
                row["COLUMN_NAME"]: row
                for row in column_rows
                if row["TABLE_NAME"] == self.name
            }
            if not column_metadata:
                return None
            key_rows = _fetch_rows(
                metadata.getPrimaryKeys(*table_id), ["KEY_SEQ", "COLUMN_NAME"]
            )
        primary_key = [
            row["COLUMN_NAME"]
            for row in sorted(key_rows, key=lambda row: int(row["KEY_SEQ"]))
        ]
        columns = [
            _column_from_metadata(name, dtype, column_metadata[name])
            for name, dtype in self._reader().load().dtypes
        ]
        return TableDefinition(tuple(columns), tuple(primary_key))

    def has_load(self, load_name: str) -> bool:
        loads_table = JdbcTable(self.spark, self.url, _LOADS_TABLE)
        loads_table.prepare(_LOADS_DEFINITION)
        matches_load = (col("table_name") == self.name) & (
            col("load_name") == load_name
        )
        return not loads_table._reader().load().filter(matches_load).isEmpty()

    def read(self, partition_col: str | None = None) -> DataFrame:
        """Read ranges of `partition_col` in parallel, defaulting to a temporal or else an integer column.

        The first and last ranges are open-ended and one includes nulls, so no row is missed.
        """
        dtypes = self._reader().load().dtypes
        candidates = (
            name
            for preferred in _PARTITION_COLUMN_TYPES
            for name, dtype in dtypes
            if dtype == preferred
        )
        partition_col = partition_col or next(candidates, None)
        if partition_col is None:
            return self._reader().load()
        column = self.dialect.quote(partition_col)
        table = self.dialect.quote(self.name)
        bounds_query = f"(SELECT MIN({column}) AS low, MAX({column}) AS high FROM {table}) extremes"
        bounds = self.spark.read.jdbc(self.url, bounds_query)
        low, high = bounds.select(
            *[col(name).cast("string") for name in bounds.columns]
        ).first()
        if low is None:
            return self._reader().load()
        return self._reader().load(
            partitionColumn=partition_col,
            lowerBound=low,
            upperBound=high,
            numPartitions=self.connections,
        )

    def _create(self, definition: TableDefinition) -> None:
        self._execute(self.dialect.create_table(self.name, definition))

    def _add_columns(self, columns: tuple[TableColumn, ...]) -> None:
        table = self.dialect.quote(self.name)
        self._execute(
            *[
                f"ALTER TABLE {table} ADD COLUMN {self.dialect.column(c)}"
                for c in columns
            ]
        )

    def _insert(self, df: DataFrame, load_name: str, replacing: bool) -> None:
        quote = self.dialect.quote
        staging_table = f"emberlog_staging_{uuid.uuid4().hex}"
        column_list = ", ".join(map(quote, df.columns))
        staging_columns = tuple(
            TableColumn(name, self.dialect.staged_text if dtype == "string" else dtype)
            for name, dtype in df.dtypes
        )
        self._execute(
            self.dialect.create_table(staging_table, TableDefinition(staging_columns))
        )
        try:
            writer = df.write.option("numPartitions", self.connections)
            writer.jdbc(self.url, quote(staging_table), mode="append")
            expected_count = df.count()
            definition = self.definition()
            key_columns = [
                column
                for column in definition.columns
                if column.name in definition.primary_key
            ]
            with self._transaction() as connection:
                if replacing:
                    _execute_update(
                        connection, self._delete_staged_keys(staging_table, key_columns)
                    )
                inserted_count = _execute_update(
                    connection,
                    f"INSERT INTO {quote(self.name)} ({column_list}) SELECT {column_list} FROM {quote(staging_table)}",
                )
                if inserted_count != expected_count:
                    raise RuntimeError(
                        f"load {load_name} staged {inserted_count} rows of {expected_count}; run it again"
                    )
                _execute_update(
                    connection,
                    f"INSERT INTO {quote(_LOADS_TABLE)} VALUES (?, ?)",
                    self.name,
                    load_name,
                )
        finally:
            self._execute(f"DROP TABLE {quote(staging_table)}")

    def _delete_staged_keys(
        self, staging_table: str, key_columns: Sequence[TableColumn]
    ) -> str:
        quote = self.dialect.quote
        table = self.dialect.quote(self.name)

        def build_predicate(column: TableColumn) -> str:
            staged_col = f"staged.{quote(column.name)}"
            comparable = (
                self.dialect.comparable_text.format(staged_col)
                if column.dtype == "string"
                else staged_col
            )
            return f"{comparable} = {table}.{quote(column.name)}"

        join_condition = " AND ".join(map(build_predicate, key_columns))
        return f"DELETE FROM {table} WHERE EXISTS (SELECT 1 FROM {quote(staging_table)} staged WHERE {join_condition})"

    def _reader(self):
        table = self.dialect.quote(self.name)
        return self.spark.read.format("jdbc").options(
            url=self.url, dbtable=table, fetchsize=10_000
        )

    def _execute(self, *statements: str) -> None:
        with self._transaction() as connection:
            for statement in statements:
                _execute_update(connection, statement)

    @contextmanager
    def _transaction(self) -> Iterator[Any]:
        with closing(
            self.spark._jvm.java.sql.DriverManager.getConnection(self.url)
        ) as connection:
            connection.setAutoCommit(False)
            try:
                yield connection
            except BaseException:
                connection.rollback()
                raise
            connection.commit()


def _execute_update(connection: Any, statement: str, *parameters: str) -> int:
    with closing(connection.prepareStatement(statement)) as prepared:
        for index, parameter in enumerate(parameters, start=1):
            prepared.setString(index, parameter)
        return prepared.executeLargeUpdate()


def _fetch_rows(result_set: Any, columns: Sequence[str]) -> list[dict[str, str]]:
    rows = []
    with closing(result_set):
        while result_set.next():
            rows.append({column: result_set.getString(column) for column in columns})
    return rows


def _column_from_metadata(
    name: str, dtype: str, metadata: dict[str, str]
) -> TableColumn:
    return TableColumn(
        name,
        dtype,
        required=metadata["IS_NULLABLE"] == "NO",
        max_length=(
            int(metadata["COLUMN_SIZE"])
            if metadata["TYPE_NAME"] in ("CHAR", "VARCHAR")
            else None
        ),
        bounded=True,
        self_filling=metadata["COLUMN_DEF"] is not None,
    )


def _quote_literal(value: Any) -> str:
    if not isinstance(value, str):
        return str(value).upper()
    if re.search(r"[\\\x00]", value):
        raise ValueError(f"databases disagree on how to quote the default {value!r}")
    return "'" + value.replace("'", "''") + "'"
