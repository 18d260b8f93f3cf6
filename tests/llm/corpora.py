"""Small synthetic corpora for tests."""

import re
import string
from collections.abc import Callable, Iterable
from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barolake.plans.equivalents import get_sql_path

_SYLLABLES = "ba de fi go lu ma ne pi ro su ta ve ké zo an el ist or um yx".split()
_WORDS = [
    "".join(Random(n).choices(_SYLLABLES, k=1 + n.bit_length() // 4))
    for n in range(4000)
]
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Names that collide with columns the operators create.
CONFLICTING_COLUMN_NAMES = (
    "n_words score spans row count length ids start offset component_id held_out redacted "
    "_salt _right_doc_id"
).split()


def prose(seed: int, n_words: int) -> str:
    """Generate text with Zipf-like word frequencies to mimic natural language."""
    weights = [1 / (rank + 3) for rank in range(len(_WORDS))]
    return " ".join(Random(seed).choices(_WORDS, weights, k=n_words))


def distinct_words(prefix: str, n_words: int) -> list[str]:
    return [f"{prefix}{n}" for n in range(n_words)]


LONG_TEXT = prose(0, 400_000)
EDGE_CASE_ROWS = [
    (-1, None),
    (-2, ""),
    (-3, " \t\n\r\v\f"),
    (-4, "of two texts under one id"),
    (-4, "the greater counts"),
    (-5, "A row that comes twice"),
    (-5, "A row that comes twice"),
    (-6, "ÉCOLE\u00a0İ 語 😀\x00 e\u0301\n\nIt's"),
    (-7, LONG_TEXT),
    (None, "a row without an id"),
]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame of ``doc_id`` and ``text``, plus extra columns with conflicting names."""
    row_type = pa.struct({"doc_id": pa.int64(), "text": pa.string()})
    df = spark.createDataFrame(
        pa.Table.from_struct_array(pa.array(list(rows), row_type))
    )
    return df.repartition(3).withColumns(
        {name: F.lit("extra") for name in CONFLICTING_COLUMN_NAMES}
    )


def dedupe_texts_by_id(rows: Iterable[tuple]) -> dict[int, str]:
    return dict(
        sorted((doc_id, text or "") for doc_id, text in rows if doc_id is not None)
    )


def lower_words(
    text: str | None, word_pattern: str = r"[^\x20\x09-\x0D]+"
) -> list[str]:
    return re.findall(word_pattern, (text or "").translate(_LOWER))


def read_stored_rows(tables_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{tables_dir}/{table_name}.parquet", columns=list(columns))
    return [tuple(row.values()) for row in table.to_pylist()]


def run_reference_sql(tables_dir: str, job: Callable) -> pa.Table:
    """Run the job's reference SQL file in DuckDB and return the result."""
    with duckdb.connect() as connection:
        for table_name in ("documents", "benchmark"):
            connection.read_parquet(f"{tables_dir}/{table_name}.parquet").create_view(
                table_name
            )
        return connection.sql(
            get_sql_path(job).read_text(encoding="utf-8")
        ).to_arrow_table()
