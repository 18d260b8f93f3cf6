"""Traverse every field of schemaless JSON documents.

These traversals need arbitrary depth and the original key order. Spark's JSON functions support
neither, so a small Python function runs over Arrow batches instead. Documents are still validated
with Spark's parser, for consistency with every other job.
"""

import json
import re
import sys
import zlib
from collections.abc import Callable, Iterable, Iterator
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barolake.operators.nested import Path, parse_json_objects

# Serialize this module with each task, so the package need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_JSON_TYPES = {
    str: "string",
    int: "number",
    float: "number",
    bool: "boolean",
    type(None): "null",
    list: "array",
}
_PLAIN_KEY_PATTERN = re.compile(r"[a-z0-9]+(_[a-z0-9]+)*")
# Keep batches small: as Python objects, a document's rows use far more memory than its JSON text.
_TEXT_BYTES_PER_BATCH = 2**19


def explode_leaf_values(df: DataFrame, json_column: str) -> DataFrame:
    """Replace ``json_column`` with one row per non-object value. Arrays are not exploded.

    ``field_path`` is the dot-separated key path; if two leaves share a path, the last is kept.
    Text that is not exactly one valid JSON object produces no rows.
    """
    schema_ddl = (
        "field_path string, json_type string, text_value string, number_value double, "
        "n_items int, array_json string"
    )
    return _explode_json(df, json_column, _describe_leaves, schema_ddl)


def explode_scalar_paths(df: DataFrame, json_column: str) -> DataFrame:
    """Replace ``json_column`` with its distinct scalar paths and types; ``[]`` marks an array."""
    return _explode_json(
        df, json_column, _distinct_scalars, "field_path string, json_type string"
    )


def explode_typed_items(
    df: DataFrame, json_column: str, items_at: Path, item_name: str
) -> DataFrame:
    """Replace ``json_column`` with one row per element of the array at ``items_at`` (at least one).

    ``cells`` lists the ``name``, ``kind`` and ``text`` of each non-null leaf in the element and in
    the rest of the document. ``name`` is the key path, prefixed with ``item_name`` or ``doc`` and
    joined with ``__``. ``kind`` is ``int`` (exactly representable as a double), ``long``,
    ``double``, ``boolean`` or ``string``; arrays and integers beyond 64 bits become strings.
    """
    schema_ddl = f"{item_name}_pos int, cells array<struct<name string, kind string, text string>>"
    return _explode_json(
        df, json_column, partial(_flatten_items, items_at, item_name), schema_ddl
    )


def _explode_json(
    df: DataFrame,
    json_column: str,
    extract_rows: Callable[[dict], Iterable[tuple]],
    schema_ddl: str,
) -> DataFrame:
    added_schema = StructType.fromDDL(schema_ddl)
    arrow_type = pa.struct(to_arrow_schema(added_schema))

    def explode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batches, json_column):
            source_indices, output_rows = [], []
            for position, text in enumerate(batch.column(json_column)):
                document_rows = list(extract_rows(json.loads(text.as_py())))
                source_indices += [position] * len(document_rows)
                output_rows += document_rows
            result = batch.drop_columns(json_column).take(
                pa.array(source_indices, pa.int32())
            )
            for field, values in zip(
                arrow_type, pa.array(output_rows, arrow_type).flatten()
            ):
                result = result.append_column(field, values)
            yield result

    parsed_df = parse_json_objects(df, F.col(json_column), "_document")
    valid_df = parsed_df.where(F.col("_document").isNotNull()).drop("_document")
    return valid_df.mapInArrow(
        explode_batches, StructType([*df.drop(json_column).schema, *added_schema])
    )


def _split_batches(
    batches: Iterable[pa.RecordBatch], json_column: str
) -> Iterator[pa.RecordBatch]:
    """Slice batches by JSON text size. A slice's last document may take it over the byte limit."""
    for batch in batches:
        start = n_bytes = 0
        for end, length in enumerate(
            pc.binary_length(batch.column(json_column)).to_pylist(), 1
        ):
            n_bytes += length
            if n_bytes >= _TEXT_BYTES_PER_BATCH or end == batch.num_rows:
                yield batch.slice(start, end - start)
                start, n_bytes = end, 0


def _walk(document: dict, enter_arrays: bool) -> Iterator[tuple[str, object]]:
    stack = list(reversed(document.items()))
    while stack:
        path, value = stack.pop()
        if isinstance(value, dict):
            stack += [
                (f"{path}.{key}", child) for key, child in reversed(value.items())
            ]
        elif enter_arrays and isinstance(value, list):
            stack += [(f"{path}[]", child) for child in reversed(value)]
        else:
            yield path, value


def _distinct_scalars(document: dict) -> set[tuple]:
    path_types = {
        (path, type(value)) for path, value in _walk(document, enter_arrays=True)
    }
    return {
        (_encode_utf8(path), _JSON_TYPES[value_type]) for path, value_type in path_types
    }


def _describe_leaves(document: dict) -> Iterator[tuple]:
    last_per_path = {
        _encode_utf8(path): value for path, value in _walk(document, enter_arrays=False)
    }
    for path, value in last_per_path.items():
        text = number = n_items = array_json = None
        match value:
            case str():
                text = _encode_utf8(value)
            case bool():
                text = json.dumps(value)
            case int() | float():
                number = float(str(value))
            case list():
                n_items = len(value)
                array_json = _encode_utf8(_to_compact_json(value))
        yield path, _JSON_TYPES[type(value)], text, number, n_items, array_json


def _flatten_items(items_at: Path, item_name: str, document: dict) -> Iterator[tuple]:
    # Convert arrays along the path to index-keyed objects, so that sibling elements are preserved.
    parent, items = document, []
    for segment in map(str, items_at[:-1]):
        if isinstance(parent.get(segment), list):
            parent[segment] = {
                str(position): item for position, item in enumerate(parent[segment])
            }
        parent = parent[segment] if isinstance(parent.get(segment), dict) else {}
    if isinstance(parent.get(items_at[-1]), list):
        items = parent.pop(items_at[-1])

    document_cells = list(_flatten_to_cells("doc", document))
    if not items:
        yield None, document_cells
    for position, item in enumerate(items):
        yield position, [*document_cells, *_flatten_to_cells(item_name, item)]


def _flatten_to_cells(name: str, value: object) -> Iterator[tuple]:
    stack = [(name, value)]
    while stack:
        name, value = stack.pop()
        if isinstance(value, dict):
            stack += [
                (f"{name}__{_sanitize_key(key)}", child) for key, child in value.items()
            ]
        elif isinstance(value, bool):
            yield name, "boolean", str(value).lower()
        elif isinstance(value, float):
            yield name, "double", repr(value)
        elif isinstance(value, int) and -(2**63) <= value < 2**63:
            yield name, "int" if abs(value) <= 2**53 else "long", str(value)
        elif value is not None:
            yield name, "string", _encode_utf8(
                value if isinstance(value, str) else _to_compact_json(value)
            )


def _sanitize_key(key: str) -> str:
    """Normalize keys that are not lower snake_case, adding a checksum to avoid name collisions."""
    if _PLAIN_KEY_PATTERN.fullmatch(key):
        return key
    return f"{re.sub('[^a-z0-9]', '', key.lower())}_{zlib.crc32(_encode_utf8(key)):08x}"


def _to_compact_json(value: object) -> str:
    return json.dumps(value, ensure_ascii=False, separators=(",", ":"))


def _encode_utf8(text: str) -> bytes:
    """Encode as UTF-8, replacing lone surrogates (which JSON escapes can produce) with ``?``."""
    return text.encode(errors="replace")
