"""High watermarks that track the latest ingested timestamp for each dataset."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barolake.functions.clock import time_literal
from barolake.operators.latest import latest_per_key
from barolake.scratch import store
from barolake.sources.lake import LakeTable

WATERMARK_SCHEMA = {
    "dataset": "string",
    "incremental_column": "string",
    "mark_value": "timestamp_ntz",
}


class UnknownDatasetError(LookupError):
    """No watermark is stored for the dataset."""


@dataclass(frozen=True)
class Watermark:
    """An incremental load cutoff: rows are new if ``column`` is strictly after ``value``."""

    dataset: str
    column: str
    value: datetime


def find_watermark(watermarks_df: DataFrame, dataset: str) -> Watermark:
    """Return the latest watermark for a dataset."""
    dataset_df = watermarks_df.filter(F.col("dataset") == dataset).select(
        *WATERMARK_SCHEMA
    )
    latest_row = dataset_df.orderBy(F.desc("mark_value")).first()
    if latest_row is None:
        raise UnknownDatasetError(f"no mark is stored for {dataset!r}")
    return Watermark(*latest_row)


def filter_after_watermark(df: DataFrame, watermark: Watermark) -> DataFrame:
    """Return the rows strictly after the watermark, excluding null timestamps."""
    return df.filter(F.col(watermark.column) > time_literal(watermark.value))


class MarkStore:
    """An append-only control table. A dataset's watermark is its maximum, so it never regresses."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._log = LakeTable(spark, path, WATERMARK_SCHEMA)

    def register(self, watermarks_df: DataFrame) -> "MarkStore":
        """Store initial watermarks for datasets that do not have one yet."""
        self._log.append_missing(watermarks_df, ["dataset"])
        return self

    def read(self) -> DataFrame:
        """Return the current watermark for every dataset."""
        return latest_per_key(self._log.read(), ["dataset"], ["mark_value"])

    def get(self, dataset: str) -> Watermark:
        """Return the current watermark for a dataset."""
        return find_watermark(self._log.read(), dataset)

    def get_or_earliest(self, dataset: str, column: str) -> Watermark:
        """Return the current watermark for a dataset, defaulting to ``datetime.min``."""
        try:
            return self.get(dataset)
        except UnknownDatasetError:
            return Watermark(dataset, column, datetime.min)

    def advance(self, watermark: Watermark, value: date) -> Watermark:
        """Advance a watermark to an equal or later date or datetime; reject earlier values."""
        if not isinstance(value, date):
            raise TypeError(f"a mark must be a date or a datetime, not {value!r}")
        timestamp = (
            value if isinstance(value, datetime) else datetime.combine(value, time.min)
        )
        if timestamp < watermark.value:
            raise ValueError(
                f"the mark of {watermark.dataset!r} is {watermark.value}; {timestamp} is earlier"
            )
        entry_df = self._log.spark.range(1, numPartitions=1).select(
            F.lit(watermark.dataset), F.lit(watermark.column), time_literal(timestamp)
        )
        self._append(entry_df)
        return Watermark(watermark.dataset, watermark.column, timestamp)

    def advance_all(self, proposals_df: DataFrame) -> DataFrame:
        """Validate one ``proposed_mark`` per ``dataset`` and store those that advance a watermark.

        Adds ``old_mark``, ``outcome`` and ``new_mark``. ``new_mark`` is read back from the store.
        """
        old = F.col("old_mark")
        proposed = F.col("proposed_mark")
        outcome = (
            F.when(old.isNull(), "unknown_dataset")
            .when(proposed.isNull(), "no_value")
            .when(proposed < old, "lower")
            .when(proposed == old, "equal")
            .otherwise("advanced")
        )
        previous_df = self.read().withColumnRenamed("mark_value", "old_mark")
        joined_df = proposals_df.join(previous_df, "dataset", "left")
        outcomes_df = store(joined_df.withColumn("outcome", outcome)).rows
        accepted_df = outcomes_df.filter(F.col("outcome") == "advanced")
        self._append(
            accepted_df.select("dataset", "incremental_column", "proposed_mark")
        )
        updated_df = self.read().select(
            "dataset", F.col("mark_value").alias("new_mark")
        )
        return outcomes_df.drop("incremental_column").join(
            updated_df, "dataset", "left"
        )

    def land_increment(
        self,
        watermark: Watermark,
        df: DataFrame,
        time_column: str,
        sink: Callable[[DataFrame], None],
    ) -> Watermark:
        """Write rows after the watermark to ``sink``, then advance it to their maximum timestamp.

        ``df`` is evaluated twice and must not change in between. An interrupted run redelivers the
        same rows, so ``sink`` should be idempotent.
        """
        increment_df = filter_after_watermark(
            df, Watermark(watermark.dataset, time_column, watermark.value)
        )
        max_timestamp = increment_df.agg(F.max(time_column)).first()[0]
        if max_timestamp is None:
            return watermark
        sink(increment_df)
        return self.advance(watermark, max_timestamp)

    def _append(self, entries_df: DataFrame) -> None:
        entries_df.toDF(*WATERMARK_SCHEMA).write.mode("append").parquet(self._log.path)
