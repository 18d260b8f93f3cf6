"""Run array code over texts in slices of bounded size, whatever batches Spark hands over."""

import pickle
from collections.abc import Callable, Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

from barolake.llm.corpus import text_or_empty

Columns = Mapping[str, object]
"""Arrays or lists of equal length, by column name."""

# The working arrays of a slice are some twenty times its size. A longer text is a slice by itself.
_MAX_SLICE_BYTES = 2**21
_MAX_SLICE_ROWS = 2048


def apply_text_udf(
    compute: Callable[[pa.Array], object], text: Column, data_type: str
) -> Column:
    """The column that ``compute`` makes of slices of ``text``; a null text is passed as empty.

    ``compute`` gives one value per text, or ``Columns`` if ``data_type`` is a struct.
    """
    spark_type = DataType.fromDDL(data_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(texts: pa.Array) -> pa.Array:
        parts = [
            _to_arrow_array(compute(texts[part]), arrow_type)
            for part in _iter_slices(texts)
        ]
        return pa.chunked_array(parts, arrow_type).combine_chunks()

    apply.__name__ = compute.__name__
    return F.arrow_udf(apply, spark_type)(text_or_empty(text))


def map_slices(
    rows: DataFrame,
    compute: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    columns: str,
) -> DataFrame:
    """The rows that ``compute`` makes of the slices of each partition. ``text`` must be filled."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterable[Columns]:
        return compute(
            batch[part] for batch in batches for part in _iter_slices(batch["text"])
        )

    return _map_batches(rows, apply, compute.__name__, columns)


def map_rows(
    jobs: DataFrame, compute: Callable[[dict], Iterable[Columns]], columns: str
) -> DataFrame:
    """Deal out rows that each stand for much work, such as a file, and run ``compute`` on each."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for job in batch.to_struct_array():
                yield from compute(job.as_py())

    dealt = jobs.repartition(get_shuffle_partitions(jobs))
    return _map_batches(dealt, apply, compute.__name__, columns)


def broadcast(spark: SparkSession, value: object) -> Broadcast:
    """Send a value of bounded size to every worker, together with the code of its class."""
    return spark.sparkContext.broadcast(_PickleByValueWrapper(value))


def get_shuffle_partitions(rows: DataFrame) -> int:
    """The number of tasks over which the session spreads a shuffle."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def get_byte_offsets(values: pa.Array) -> np.ndarray:
    """Where each text or binary value starts in :func:`joined_bytes`, and where the last ends."""
    offsets = _get_arrow_offsets(values)
    return offsets.astype(np.int64) - offsets[0]


def concat_bytes(values: pa.Array) -> bytes:
    """All texts or binary values, one after another."""
    offsets = _get_arrow_offsets(values)
    return values.buffers()[2][offsets[0] : offsets[-1]].to_pybytes()


def split_bytes(data: bytes, bounds: np.ndarray) -> pa.Array:
    """The binary values that lie between successive bounds. The data is not copied."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(bounds, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Where each of several runs starts if they follow one another, and where the last ends."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


class _PickleByValueWrapper:
    """Unpickles as the value inside. A broadcast alone would name a class that workers may lack."""

    def __init__(self, value: object) -> None:
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)


def _map_batches(
    rows: DataFrame, apply: Callable, name: str, columns: str
) -> DataFrame:
    schema = StructType.fromDDL(columns)
    row_type = pa.struct(to_arrow_schema(schema))

    def typed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for result in apply(batches):
            yield pa.RecordBatch.from_struct_array(_to_arrow_array(result, row_type))

    # The plan shows this name.
    typed.__name__ = name
    return rows.mapInArrow(typed, schema)


def _get_arrow_offsets(values: pa.Array) -> np.ndarray:
    width = (
        np.int64 if values.type in (pa.large_string(), pa.large_binary()) else np.int32
    )
    up_to_end = np.frombuffer(
        values.buffers()[1], width, values.offset + len(values) + 1
    )
    return up_to_end[values.offset :]


def _iter_slices(texts: pa.Array) -> Iterator[slice]:
    bounds, start = get_byte_offsets(texts), 0
    while start < len(texts):
        fitting = (
            int(np.searchsorted(bounds, bounds[start] + _MAX_SLICE_BYTES, "right")) - 1
        )
        end = min(max(fitting, start + 1), start + _MAX_SLICE_ROWS)
        yield slice(start, end)
        start = end


def _to_arrow_array(values: object, arrow_type: pa.DataType) -> pa.Array:
    if isinstance(values, Mapping):
        fields = [
            _to_arrow_array(values[field.name], field.type) for field in arrow_type
        ]
        return pa.StructArray.from_arrays(fields, fields=list(arrow_type))
    return (
        values.cast(arrow_type)
        if isinstance(values, pa.Array)
        else pa.array(values, arrow_type)
    )
