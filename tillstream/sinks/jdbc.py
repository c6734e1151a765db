"""JDBC sink that stages rows in parallel and commits them in a single transaction."""

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, sha2, struct, to_json

from tillstream.session import cached, stream_id

ROW_KEY = "row_key"
_DEFAULT_OPTIONS = {
    "batchsize": "10000",
    "numPartitions": "16",
    "pushDownPredicate": "false",
}


class JdbcTable:
    """A batch, keyed or snapshot sink backed by a JDBC table, which is created on first write.

    Tasks load a staging table that is copied to the target in one transaction, so batch replays
    and task retries cannot create duplicates. ``options`` are Spark JDBC options, such as
    ``user``, ``password`` and ``numPartitions`` (the maximum number of connections).

    Upserts match on ``row_key``, a hash of ``keys``, because database collations often ignore
    case or trailing spaces. For batch appends, a companion ``<table>_writer`` table records the
    ID of the streaming query that owns the target.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        table: str,
        keys: Sequence[str] = (),
        options: Mapping[str, str] | None = None,
    ):
        self._spark = spark
        self._url = url
        self._table = table
        self._keys = list(keys)
        self._options = {**_DEFAULT_OPTIONS, **(options or {})}

    def append(self, rows: DataFrame, batch_id: int | None = None) -> None:
        deletes = []
        if batch_id is not None:
            self._claim(stream_id(rows.sparkSession) or "none")
            self._refuse_if_past(batch_id)
            rows = rows.withColumn("batch_id", lit(batch_id).cast("long"))
            deletes = [
                f"DELETE FROM {self._table} WHERE {self._quoted('batch_id')} = {batch_id:d}"
            ]
        with self._staged(rows) as staging:
            self._execute(*deletes, self._insert(rows, staging))

    def upsert(self, rows: DataFrame, batch_id: int | None = None) -> None:
        if not self._keys:
            raise ValueError(f"{self._table} needs keys for an upsert")
        rows = rows.withColumn(ROW_KEY, sha2(to_json(struct(*self._keys)), 256))
        key = self._quoted(ROW_KEY)
        with self._staged(rows) as staging:
            delete_sql = f"DELETE FROM {self._table} WHERE {key} IN (SELECT {key} FROM {staging})"
            self._execute(delete_sql, self._insert(rows, staging))

    def replace(self, rows: DataFrame, batch_id: int | None = None) -> None:
        with self._staged(rows) as staging:
            self._execute(f"DELETE FROM {self._table}", self._insert(rows, staging))

    def exists(self) -> bool:
        with self._connection() as connection:
            metadata = connection.getMetaData()
            name = self._table
            if metadata.storesUpperCaseIdentifiers():
                name = name.upper()
            elif metadata.storesLowerCaseIdentifiers():
                name = name.lower()
            schema, _, name = name.rpartition(".")
            tables = metadata.getTables(
                connection.getCatalog(), schema or None, name, None
            )
            with closing(tables):
                # getTables treats "_" as a single-character wildcard, so check for an exact match.
                return any(
                    tables.getString("TABLE_NAME") == name
                    for _ in iter(tables.next, False)
                )

    def read(self) -> DataFrame:
        """Read the table over a single connection. Intended for offsets and small reports."""
        return self._read(self._table).drop(ROW_KEY)

    def _read(self, table: str) -> DataFrame:
        return self._spark.read.jdbc(self._url, table, properties=self._options)

    def _count(self, table: str, condition: str = "1 = 1") -> int:
        query = f"(SELECT COUNT(*) AS row_total FROM {table} WHERE {condition}) counted"
        return self._read(query).first()[0]

    def _claim(self, query_id: str) -> None:
        """Ensure only the streaming query that wrote the first batch can write or replay others."""
        writers = JdbcTable(
            self._spark, self._url, f"{self._table}_writer", options=self._options
        )
        if not writers.exists():
            self._execute(f"CREATE TABLE {writers._table} (stream_id VARCHAR(36))")
        if self._count(writers._table, f"stream_id = '{query_id}'"):
            return
        if self.exists() and self._count(self._table):
            raise ValueError(f"{self._table} was written under another checkpoint")
        insert_sql = f"INSERT INTO {writers._table} VALUES ('{query_id}')"
        self._execute(f"DELETE FROM {writers._table}", insert_sql)

    def _refuse_if_past(self, batch_id: int) -> None:
        """Raise if later batches exist, so a query with a new checkpoint cannot reuse old IDs."""
        if self.exists() and self._count(
            self._table, f"{self._quoted('batch_id')} > {batch_id:d}"
        ):
            raise ValueError(
                f"{self._table} is already past batch {batch_id}; "
                "it was written under another checkpoint"
            )

    def _load(self, rows: DataFrame, table: str, mode: str) -> None:
        options = dict(self._options)
        if ROW_KEY in rows.columns:
            column_types = [
                options.get("createTableColumnTypes"),
                f"{ROW_KEY} VARCHAR(64)",
            ]
            options["createTableColumnTypes"] = ", ".join(filter(None, column_types))
        rows.write.jdbc(self._url, table, mode, options)

    @contextmanager
    def _connection(self) -> Iterator:
        java = self._spark._jvm.java
        properties = java.util.Properties()
        for key, value in self._options.items():
            properties.setProperty(key, value)
        with closing(
            java.sql.DriverManager.getConnection(self._url, properties)
        ) as connection:
            yield connection

    def _execute(self, *statements: str) -> None:
        """Execute the statements in a single transaction."""
        with self._connection() as connection:
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    connection.createStatement().executeUpdate(statement)
                connection.commit()
            except Exception:
                connection.rollback()
                raise

    @cached_property
    def _quote(self) -> str:
        with self._connection() as connection:
            return connection.getMetaData().getIdentifierQuoteString()

    def _quoted(self, column: str) -> str:
        return self._quote + column.replace(self._quote, 2 * self._quote) + self._quote

    @contextmanager
    def _staged(self, rows: DataFrame) -> Iterator[str]:
        """Load ``rows`` into a staging table, yield its name and drop it on exit."""
        if not self.exists():
            self._create(like=rows)
        staging = f"{self._table}_{uuid.uuid4().hex[:12]}"
        self._load(rows.limit(0), staging, "errorifexists")
        try:
            with cached(rows):
                expected = rows.count()
                self._load(rows, staging, "append")
            loaded = self._count(staging)
            if loaded != expected:
                raise OSError(
                    f"a retried task left {loaded} rows, not {expected}; run again"
                )
            yield staging
        finally:
            self._execute(f"DROP TABLE {staging}")

    def _create(self, like: DataFrame) -> None:
        self._load(like.limit(0), self._table, "errorifexists")
        for column in {ROW_KEY, "batch_id"}.intersection(like.columns):
            index_name = f"{self._table.rpartition('.')[2]}_{column}"
            self._execute(
                f"CREATE INDEX {index_name} ON {self._table} ({self._quoted(column)})"
            )

    def _insert(self, rows: DataFrame, staging: str) -> str:
        columns = ", ".join(map(self._quoted, rows.columns))
        return f"INSERT INTO {self._table} ({columns}) SELECT {columns} FROM {staging}"
