"""SQL database access, and the cached catalog that defines which columns to extract."""

from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, DataFrameReader, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from barolake import files
from barolake.schema import ddl

CATALOG_SCHEMA = {
    "table_name": "string",
    "column_name": "string",
    "column_pos": "int",
    "sql_type": "string",
    "is_nullable": "boolean",
    "default_text": "string",
    "is_primary_key": "boolean",
    "refers_to": "string",
}


class UnknownTableError(LookupError):
    """The table was not found in the catalog or the database."""


class TableSource(Protocol):
    """Interface for sources that tables can be extracted from."""

    def read(
        self, spark: SparkSession, table: str, split_by: str | None = None
    ) -> DataFrame:
        """Read a full table. ``split_by`` suggests a partition column for parallel reads."""

    def has_table(self, spark: SparkSession, table: str) -> bool:
        """Return whether the table exists."""


@dataclass(frozen=True)
class ParquetDump:
    """A directory that stores each table as ``<table>.parquet``."""

    folder: str

    def read(
        self, spark: SparkSession, table: str, split_by: str | None = None
    ) -> DataFrame:
        """Read a full table. ``split_by`` is ignored because Spark splits files automatically."""
        return spark.read.parquet(f"{self.folder}/{table}.parquet")

    def has_table(self, spark: SparkSession, table: str) -> bool:
        """Return whether the table exists in the directory."""
        return files.exists(spark, f"{self.folder}/{table}.parquet")


@dataclass(frozen=True)
class Database:
    """A JDBC database, limited to ``connections`` concurrent connections."""

    url: str = field(repr=False)
    user: str | None = None
    password: str | None = field(default=None, repr=False)
    connections: int = 8
    batch_size: int = 10_000

    def read(
        self, spark: SparkSession, table: str, split_by: str | None = None
    ) -> DataFrame:
        """Read a full table, range-partitioned on ``split_by`` if it is an integer column.

        Filters and projections on the result are pushed down to the database.
        """
        unpartitioned_df = self._reader(spark, table).load()
        if split_by is None or not isinstance(
            unpartitioned_df.schema[split_by].dataType, IntegralType
        ):
            return unpartitioned_df
        lower_bound, upper_bound = self.extremes(spark, table, split_by)
        if lower_bound is None:
            return unpartitioned_df
        return self._reader(spark, table).load(
            partitionColumn=split_by,
            lowerBound=lower_bound,
            upperBound=upper_bound,
            numPartitions=self.connections,
        )

    def extremes(self, spark: SparkSession, table: str, column: str) -> Row:
        """Query the database for a column's min and max. Both are null if it has no values."""
        query = f'SELECT MIN("{column}") AS lo, MAX("{column}") AS hi FROM {table}'
        return self._reader(spark, f"({query}) extremes").load().first()

    def insert(self, df: DataFrame, table: str) -> None:
        """Insert rows in parallel. Tasks commit independently, so retries may create duplicates."""
        writer = df.write.format("jdbc").mode("append").options(**self._credentials())
        writer.save(
            url=self.url,
            dbtable=table,
            numPartitions=self.connections,
            batchsize=self.batch_size,
        )

    def has_table(self, spark: SparkSession, table: str) -> bool:
        """Whether an unquoted ``table`` or ``schema.table`` exists."""
        with self._connection(spark) as connection:
            return bool(_declared_columns(connection, table))

    def assigns(self, spark: SparkSession, table: str, column: str) -> bool:
        """Return whether a column is auto-incremented, such as a serial or identity column."""
        with self._connection(spark) as connection:
            columns_by_name = {
                col["COLUMN_NAME"]: col for col in _declared_columns(connection, table)
            }
        return columns_by_name[column]["IS_AUTOINCREMENT"] == "YES"

    def catalog(self, spark: SparkSession, tables: Sequence[str]) -> DataFrame:
        """Fetch the current column metadata for ``tables``, conforming to ``CATALOG_SCHEMA``."""
        entries = []
        with self._connection(spark) as connection:
            for table in tables:
                entries += _catalog_entries(connection, table)
        return spark.createDataFrame(entries, ddl(CATALOG_SCHEMA))

    def transact(self, spark: SparkSession, statements: Sequence[str]) -> None:
        """Execute statements in a single transaction, rolling back if any of them fails."""
        with self._connection(spark) as connection:
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    connection.createStatement().executeUpdate(statement)
                connection.commit()
            except Exception:
                connection.rollback()
                raise

    def _credentials(self) -> dict[str, str]:
        credentials = {"user": self.user, "password": self.password}
        return {name: value for name, value in credentials.items() if value is not None}

    def _reader(self, spark: SparkSession, table: str) -> DataFrameReader:
        return spark.read.format("jdbc").options(
            url=self.url,
            dbtable=table,
            fetchsize=self.batch_size,
            preferTimestampNTZ=True,
            **self._credentials(),
        )

    @contextmanager
    def _connection(self, spark: SparkSession) -> Iterator:
        properties = spark._jvm.java.util.Properties()
        for name, value in self._credentials().items():
            properties.setProperty(name, value)
        driver_manager = spark._jvm.java.sql.DriverManager
        with closing(driver_manager.getConnection(self.url, properties)) as connection:
            yield connection


@dataclass(frozen=True)
class CatalogEntry:
    """Catalog metadata for one table: its ordered columns and primary key."""

    table: str
    columns: tuple[str, ...]
    primary_key: tuple[str, ...]


def find_table(catalog_df: DataFrame, table: str) -> CatalogEntry:
    """Look up a table in the catalog. Collects one row per column."""
    columns_df = catalog_df.filter(F.col("table_name") == table)
    columns = sorted(
        set(columns_df.select("column_pos", "column_name", "is_primary_key").collect())
    )
    if not columns:
        raise UnknownTableError(f"the catalog lists no columns for {table!r}")
    return CatalogEntry(
        table,
        tuple(column.column_name for column in columns),
        tuple(column.column_name for column in columns if column.is_primary_key),
    )


def extract(spark: SparkSession, source: TableSource, entry: CatalogEntry) -> DataFrame:
    """Read a full table, selecting the cataloged columns in catalog order."""
    split_by = entry.primary_key[0] if entry.primary_key else None
    return source.read(spark, entry.table, split_by).select(*entry.columns)


def _catalog_entries(connection, table: str) -> Iterator[dict]:
    columns = _declared_columns(connection, table)
    if not columns:
        raise UnknownTableError(f"the database has no table {table!r}")
    metadata = connection.getMetaData()
    identifier = _resolve_table_name(connection, table)
    primary_key = {
        key["COLUMN_NAME"]
        for key in _iter_result_set(metadata.getPrimaryKeys(None, *identifier))
    }
    foreign_keys = {
        key["FKCOLUMN_NAME"]: f"{key['PKTABLE_NAME']}.{key['PKCOLUMN_NAME']}"
        for key in _iter_result_set(metadata.getImportedKeys(None, *identifier))
    }
    for column in columns:
        name = column["COLUMN_NAME"]
        type_name = column["TYPE_NAME"].upper()
        yield {
            "table_name": table,
            "column_name": name,
            "column_pos": int(column["ORDINAL_POSITION"]),
            "sql_type": (
                f"{type_name}({column['COLUMN_SIZE']})"
                if type_name == "VARCHAR"
                else type_name
            ),
            "is_nullable": column["IS_NULLABLE"] != "NO",
            "default_text": column["COLUMN_DEF"],
            "is_primary_key": name in primary_key,
            "refers_to": foreign_keys.get(name, ""),
        }


def _declared_columns(connection, table: str) -> list[dict[str, str]]:
    schema, name = _resolve_table_name(connection, table)
    # JDBC treats the name as a LIKE pattern, where an underscore matches any character.
    matches = _iter_result_set(
        connection.getMetaData().getColumns(None, schema, name, None)
    )
    return [column for column in matches if column["TABLE_NAME"] == name]


def _resolve_table_name(connection, table: str) -> tuple[str, str]:
    """Resolve an unquoted table name to ``(schema, name)`` in the database's identifier case."""
    stores_uppercase = connection.getMetaData().storesUpperCaseIdentifiers()
    schema, _, name = (table.upper() if stores_uppercase else table.lower()).rpartition(
        "."
    )
    return schema or connection.getSchema(), name


def _iter_result_set(result_set) -> Iterator[dict[str, str]]:
    """Yield each row of a JDBC metadata result set as a dict of strings."""
    metadata = result_set.getMetaData()
    names = [
        metadata.getColumnLabel(i + 1).upper() for i in range(metadata.getColumnCount())
    ]
    with closing(result_set):
        while result_set.next():
            yield {
                name: result_set.getString(i) for i, name in enumerate(names, start=1)
            }
