"""Read and prepare corpus tables, each stored as ``<tables_dir>/<name>.parquet``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barolake.operators.joins import lookup_join
from barolake.scratch import Stored, store

_MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_corpus(
    spark: SparkSession, tables_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a corpus table: ``documents``, ``labels``, ``benchmark`` or ``pages``.

    Also caps the session's Arrow batch size unless it is already configured. Spark's default suits
    narrow rows; full documents fill each batch, and several copies of it are held off-heap.
    """
    if spark.conf.get(_MAX_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_KEY, "8m")
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def assign_fold(n_folds: int) -> Column:
    """Assign a zero-based fold by hashing ``doc_id``, so assignments are stable across runs."""
    return F.crc32(F.col("doc_id").cast("string")) % n_folds


def text_or_empty(text: Column) -> Column:
    """Cast to string, replacing null with an empty string."""
    return F.coalesce(text.cast("string"), F.lit(""))


def select_document_texts(docs_df: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text`` (null becomes empty), then apply :func:`deduplicate_by_id`."""
    doc_id = F.col("doc_id").cast("bigint")
    text = text_or_empty(F.col("text"))
    return deduplicate_by_id(docs_df.select(doc_id.alias("doc_id"), text.alias("text")))


def deduplicate_by_id(docs_df: DataFrame) -> DataFrame:
    """Drop null IDs and deduplicate by ``doc_id``, keeping the row whose text sorts last.

    Duplicates are detected from the IDs alone, so only the texts of duplicate rows are shuffled.
    """
    valid_df = docs_df.filter(F.col("doc_id").isNotNull())
    duplicate_ids = store(
        valid_df.groupBy("doc_id").count().filter("count > 1").select("doc_id")
    )
    if duplicate_ids.rows.isEmpty():
        duplicate_ids.free()
        return valid_df
    max_text_row = F.max_by(F.struct("*"), text_or_empty(F.col("text"))).alias("row")
    deduped_df = (
        _join_on_doc_id(valid_df, duplicate_ids, "left_semi")
        .groupBy("doc_id")
        .agg(max_text_row)
    )
    return _join_on_doc_id(valid_df, duplicate_ids, "left_anti").union(
        deduped_df.select("row.*")
    )


def exclude_ids(docs_df: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Drop rows whose ``doc_id`` is in ``excluded_df``. Texts are shuffled only if it is large."""
    return _join_on_doc_id(docs_df, store(excluded_df.select("doc_id")), "left_anti")


def _join_on_doc_id(docs_df: DataFrame, ids: Stored, how: str) -> DataFrame:
    # Nest the input columns in a struct to avoid name collisions with columns added by the join.
    nested_df = docs_df.select("doc_id", F.struct("*").alias("row"))
    return lookup_join(nested_df, ids, ["doc_id"], how).select("row.*")
