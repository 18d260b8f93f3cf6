"""Store a corpus as token ids in seekable files, and read it back in full or by document id.

A folder contains files in the :mod:`barolake.llm.frames` format and a Parquet ``manifest`` listing
them. Each task attempt writes its own files and Spark commits the manifest, so orphan files from
failed or retried tasks are never read.
"""

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barolake import files
from barolake.llm import storage
from barolake.llm.batches import (
    Columns,
    counts_to_offsets,
    broadcast,
    map_rows,
    map_slices,
)
from barolake.llm.corpus import select_document_texts
from barolake.llm.encoding import TOKEN_ID_DTYPE, Encoder
from barolake.llm.frames import FrameReader, FrameWriter

_MANIFEST_SCHEMA = "file string, first_doc_id bigint, last_doc_id bigint, n_docs bigint, n_tokens bigint"
_DOCUMENTS_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
# Limits the size of the seek table, which writers and readers hold in memory.
_DOCS_PER_FILE = 2**18
_TOKENS_PER_BATCH = 2**20


def write_token_files(
    docs: DataFrame,
    folder: str,
    encoder: Encoder,
    tokens_per_file: int = 2**28,
    level: int = 3,
) -> None:
    """Tokenize each document and write the token ids to a new folder, by ascending ``doc_id``.

    Each text is one frame regardless of length; null or empty text stores only the end token. Rows
    with null ids are dropped, and duplicate ids keep the maximum text. Other columns are ignored.
    Empty input produces an empty manifest. Files roll over on reaching ``tokens_per_file``.
    """
    spark = docs.sparkSession
    folder = files.qualify_path(spark, folder)
    broadcast_encoder = broadcast(spark, encoder)
    id_bytes = 2 if encoder.greatest_id < 2**16 else 4

    def write_files(slices: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        encoded_docs = chain.from_iterable(
            zip(
                batch["doc_id"].to_pylist(),
                broadcast_encoder.value.encode(batch["text"]).to_pylist(),
            )
            for batch in slices
        )
        for first_doc in encoded_docs:
            filename = storage.make_attempt_filename(".zst")
            with storage.open_for_writing(f"{folder}/{filename}") as file:
                writer = FrameWriter(file, id_bytes, level)
                for doc_id, token_ids in chain([first_doc], encoded_docs):
                    writer.add(doc_id, np.frombuffer(token_ids, TOKEN_ID_DTYPE))
                    if (
                        writer.n_tokens >= tokens_per_file
                        or len(writer.doc_ids) == _DOCS_PER_FILE
                    ):
                        break
                writer.finish()
            yield {
                "file": [filename],
                "first_doc_id": writer.doc_ids[:1],
                "last_doc_id": writer.doc_ids[-1:],
                "n_docs": [len(writer.doc_ids)],
                "n_tokens": [writer.n_tokens],
            }

    # Sort before tokenizing; otherwise range partition sampling would tokenize everything twice.
    sorted_docs = (
        select_document_texts(docs)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
    )
    map_slices(sorted_docs, write_files, _MANIFEST_SCHEMA).write.parquet(
        f"{folder}/manifest"
    )


def read_token_files(
    spark: SparkSession, folder: str, doc_ids_df: DataFrame | None = None
) -> DataFrame:
    """Return ``doc_id``, ``start``, ``n_tokens`` and token ``ids`` for each stored document.

    ``start`` is the document's token offset in the corpus, and ``ids`` holds little-endian uint32
    values. If ``doc_ids_df`` is given, only frames matching its ``doc_id`` column are read and
    decompressed; unknown, null and duplicate ids add no rows. A corrupt frame raises an error.
    """
    folder = files.qualify_path(spark, folder)
    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest")
    # This unpartitioned window only has one row per file.
    cumulative_tokens = F.sum("n_tokens").over(Window.orderBy("first_doc_id"))
    files_df = manifest.withColumn("start", cumulative_tokens - F.col("n_tokens"))
    if doc_ids_df is not None:
        files_df = files_df.join(
            _group_ids_by_file(manifest, doc_ids_df), "first_doc_id"
        )

    def read_file(entry: dict) -> Iterator[Columns]:
        with storage.open_for_reading(f"{folder}/{entry['file']}") as file:
            reader = FrameReader(file, entry["file"])
            starts = entry["start"] + counts_to_offsets(reader.n_tokens)
            frame_indices = np.flatnonzero(
                np.isin(reader.doc_ids, entry.get("wanted", reader.doc_ids))
            )
            batch_ids = np.cumsum(reader.n_tokens[frame_indices]) // _TOKENS_PER_BATCH
            for batch in np.split(
                frame_indices, np.flatnonzero(np.diff(batch_ids)) + 1
            ):
                yield {
                    "doc_id": reader.doc_ids[batch],
                    "start": starts[batch],
                    "n_tokens": reader.n_tokens[batch],
                    "ids": [
                        reader.read(i).astype(TOKEN_ID_DTYPE).tobytes() for i in batch
                    ],
                }

    return map_rows(files_df, read_file, _DOCUMENTS_SCHEMA)


def _group_ids_by_file(manifest: DataFrame, doc_ids_df: DataFrame) -> DataFrame:
    """Group the requested ids by the ``first_doc_id`` of the only file that could contain them."""
    first_doc_ids = np.sort(manifest.select("first_doc_id").toArrow()[0].to_numpy())

    @F.arrow_udf("bigint")
    def find_file_key(doc_ids: pa.Array) -> pa.Array:
        file_indices = (
            np.searchsorted(first_doc_ids, doc_ids.fill_null(0).to_numpy(), "right") - 1
        )
        return pa.array(first_doc_ids).take(
            pa.array(file_indices, mask=file_indices < 0)
        )

    distinct_ids_df = (
        doc_ids_df.select(F.col("doc_id").cast("bigint")).dropna().distinct()
    )
    # Any number of nonexistent ids can map to one file, so split long lists into chunks.
    rank = F.row_number().over(Window.partitionBy("first_doc_id").orderBy("doc_id"))
    return (
        distinct_ids_df.withColumn("first_doc_id", find_file_key("doc_id"))
        .withColumn("list_no", F.floor(rank / _DOCS_PER_FILE))
        .groupBy("first_doc_id", "list_no")
        .agg(F.collect_list("doc_id").alias("wanted"))
    )
