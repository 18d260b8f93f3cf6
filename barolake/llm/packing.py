"""Bin-pack tokenized documents into training sequences, splitting only oversized documents.

The three steps can be used independently: :func:`split_into_pieces`, :func:`pack_pieces` and
:func:`assemble_sequences`. Only a length histogram, with at most one row per length, is collected
to the driver.
"""

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barolake.llm.batches import (
    Columns,
    counts_to_offsets,
    broadcast,
    get_byte_offsets,
    split_bytes,
    concat_bytes,
    map_slices,
    get_shuffle_partitions,
)
from barolake.llm.corpus import select_document_texts
from barolake.llm.encoding import TOKEN_ID_DTYPE, Encoder
from barolake.llm.patterns import Pattern, plan_patterns
from barolake.scratch import store

MAX_SEQUENCE_LENGTH = 1024

_PIECES_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
_SHARDS_PER_TASK = 8


def split_into_pieces(
    docs: DataFrame, encoder: Encoder, capacity: int = MAX_SEQUENCE_LENGTH
) -> DataFrame:
    """Tokenize documents of any length and split them into pieces of at most ``capacity`` tokens.

    Returns one row per piece with ``doc_id``, ``piece`` (zero-based), ``start``, ``length`` and
    ``ids``. Only a document's first piece may be shorter than ``capacity``. ``start`` is the token
    offset within the document, and ``ids`` holds little-endian unsigned 32-bit integers.

    A null or empty text yields one piece containing the end-of-text token. Rows with a null ID are
    dropped, and duplicate IDs resolve to the lexicographically greatest text. Other columns are
    ignored, and empty input returns an empty DataFrame.
    """
    broadcast_encoder = broadcast(docs.sparkSession, encoder)

    def encode_and_split(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            encoded = broadcast_encoder.value.encode(batch["text"])
            doc_offsets = get_byte_offsets(encoded) // TOKEN_ID_DTYPE.itemsize
            n_pieces = -(-np.diff(doc_offsets) // capacity)
            doc_indices = np.repeat(np.arange(len(batch)), n_pieces)
            piece_indices = (
                np.arange(len(doc_indices)) - counts_to_offsets(n_pieces)[doc_indices]
            )
            piece_offsets = np.append(
                0,
                doc_offsets[doc_indices + 1]
                - capacity * (n_pieces[doc_indices] - 1 - piece_indices),
            )
            yield {
                "doc_id": batch["doc_id"].take(doc_indices),
                "piece": piece_indices,
                "start": piece_offsets[:-1] - doc_offsets[doc_indices],
                "length": np.diff(piece_offsets),
                "ids": split_bytes(
                    concat_bytes(encoded), piece_offsets * TOKEN_ID_DTYPE.itemsize
                ),
            }

    return map_slices(select_document_texts(docs), encode_and_split, _PIECES_SCHEMA)


def pack_pieces(pieces: DataFrame, capacity: int = MAX_SEQUENCE_LENGTH) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with ``doc_id``, ``piece`` and ``length``.

    Sequences are numbered from 0 and filled without gaps. Every row, including duplicates, gets a
    unique position. Existing ``sequence_id`` and ``offset`` columns are replaced; other columns are
    preserved and shuffled once. Raises ``ValueError`` if a length is null or out of range.
    """
    stored_pieces = store(pieces.drop("sequence_id", "offset")).rows
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(stored_pieces.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )

    # The slot table has one row per (pattern, length), regardless of the number of pieces.
    slots = stored_pieces.sparkSession.createDataFrame(
        _build_slot_table(plan_patterns(histogram, capacity))
    )
    join_condition = F.expr(
        "length = slot_length AND rank >= first_rank AND rank < end_rank"
    )
    return (
        _rank_within_length(stored_pieces, histogram, capacity)
        .join(F.broadcast(slots), join_condition)
        .selectExpr(
            "row.*",
            "first_sequence + (rank - first_rank) div copies AS sequence_id",
            "first_offset + (rank - first_rank) % copies * length AS offset",
        )
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Aggregate pieces by ``sequence_id`` into ``doc_ids``, ``offsets`` and concatenated ``ids``."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("parts")
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
            F.aggregate(
                "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
        )
    )


def _build_slot_table(plan: Counter[Pattern]) -> pa.Table:
    """Build a lookup table mapping each length's rank ranges to sequence ranges and offsets."""
    column_names = (
        "slot_length",
        "first_rank",
        "end_rank",
        "copies",
        "first_sequence",
        "first_offset",
    )
    slots, n_assigned, sequence_id = [], Counter(), 0
    for pattern, n_sequences in sorted(plan.items()):
        offset = 0
        for length, copies in Counter(pattern).items():
            first_rank = n_assigned[length]
            n_assigned[length] += copies * n_sequences
            slots.append(
                (length, first_rank, n_assigned[length], copies, sequence_id, offset)
            )
            offset += copies * length
        sequence_id += n_sequences
    return pa.Table.from_struct_array(
        pa.array(slots, pa.struct(dict.fromkeys(column_names, pa.int64())))
    )


def _rank_within_length(
    pieces: DataFrame, histogram: dict[int, int], capacity: int
) -> DataFrame:
    """Wrap each piece in a ``row`` struct and add its zero-based ``rank`` within its ``length``.

    To avoid skew, each length is sharded in proportion to its frequency. The number of shards is
    bounded by the capacity and the number of tasks, so the table of shard sizes can be broadcast.
    """
    rows_per_shard = 1 + sum(histogram.values()) // (
        _SHARDS_PER_TASK * get_shuffle_partitions(pieces)
    )
    n_shards = [
        1 + histogram.get(length, 0) // rows_per_shard for length in range(capacity + 1)
    ]
    n_shards_sql = ", ".join(map(str, n_shards))
    shard = F.expr(f"pmod(xxhash64(doc_id, piece), array({n_shards_sql})[int(length)])")
    sharded = pieces.select(F.struct("*").alias("row"), "length", shard.alias("shard"))

    running_count = F.sum("count").over(Window.partitionBy("length").orderBy("shard"))
    shard_sizes = sharded.groupBy("length", "shard").count()
    shard_offsets = shard_sizes.select(
        "length", "shard", (running_count - F.col("count")).alias("n_before")
    )
    shard_window = Window.partitionBy("length", "shard").orderBy(
        "row.doc_id", "row.piece"
    )
    rank = F.col("n_before") + F.row_number().over(shard_window) - 1
    return sharded.join(F.broadcast(shard_offsets), ["length", "shard"]).withColumn(
        "rank", rank
    )
