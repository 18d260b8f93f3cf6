"""Replay stored tables through a streaming job to build or rebuild its output table."""

import math
from collections.abc import Callable, Iterator, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barolake import files
from barolake.scratch import unique_name
from barolake.sources.lake import LakeTable, View
from barolake.streaming.runner import stream_files
from barolake.weather.workspace import Workspace


def replay(
    work: Workspace,
    run_job: Callable[..., LakeTable | View],
    tables: Mapping[str, DataFrame],
    n_batches: int = 3,
) -> LakeTable | View:
    """Land the tables as batches of files, calling ``run_job(work, *streams)`` after each batch.

    The job stops after each batch and resumes from its checkpoint, as it does in scheduled runs.
    """
    feeds = [
        _deliver_batches(df, work.path(f"feeds/{name}"), n_batches)
        for name, df in tables.items()
    ]
    for streams in zip(*feeds):
        output_table = run_job(work, *streams)
    return output_table


def _deliver_batches(df: DataFrame, folder: str, n_batches: int) -> Iterator[DataFrame]:
    """Land a table in ``folder`` one batch at a time, yielding a file stream after each.

    Batches are consecutive ranges of the first column, an id that increases in arrival order. All
    are staged in a hidden subfolder in one pass, each split into enough files to use every core.
    """
    spark = df.sparkSession
    arrival_id = F.col(df.columns[0])
    stats = df.agg(F.min(arrival_id), F.max(arrival_id), F.count("*")).first()
    min_id, max_id, n_rows = (value or 0 for value in stats)
    upper_bounds = [
        min_id + (max_id - min_id) * i // n_batches for i in range(1, n_batches + 1)
    ]
    batched_df = df.withColumn(
        "part", sum((arrival_id > bound).cast("int") for bound in upper_bounds)
    )
    rows_per_file = math.ceil(
        n_rows / n_batches / spark.sparkContext.defaultParallelism
    )
    name = unique_name()
    staging_path = f"{folder}/_{name}"
    batched_df.write.option("maxRecordsPerFile", rows_per_file).partitionBy(
        "part"
    ).parquet(staging_path)

    for i in range(n_batches):
        if files.exists(spark, f"{staging_path}/part={i}"):
            files.rename(spark, f"{staging_path}/part={i}", f"{folder}/{name}-{i}")
        yield stream_files(spark, folder, dict(df.dtypes))
