"""Parse JSON documents once, then extract typed columns according to a declared schema.

Documents are parsed to ``VARIANT``. Unlike ``from_json``, this distinguishes malformed JSON from a
type mismatch, and a mismatch nulls only that value rather than the enclosing array.
"""

import re
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, StructType

from barolake.session import apply_defaults

Path = Sequence[str | int]

_JSON_WHITE_SPACE = " \t\r\n"
_PLAIN_KEY_PATTERN = re.compile(r"\w+", re.ASCII)
_JSON_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
# Spark's parser accepts any valid document within these limits, but may report others as malformed.
_MAX_BYTES = 16_000_000
_MAX_KEY_LENGTH = 50_000
_MAX_NUMBER_LENGTH = 1000
_MAX_DEPTH = 998


def parse_json_objects(df: DataFrame, text: Column, output_column: str) -> DataFrame:
    """Parse ``text`` into a variant column, which is null unless it is exactly one JSON object.

    Potentially valid text that is too large or too deeply nested for the parser raises an error,
    so that a valid document is never treated as malformed.
    """
    apply_defaults(df.sparkSession)
    # Spark's parser ignores anything after the first value. To detect trailing content, wrap the
    # text in an array with a checksum, which is the second element only if nothing else follows.
    checksum = F.xxhash64(text).cast("string")
    parse_result = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(","), checksum, F.lit("]"))
    )
    error_message = F.concat(
        F.lit("a document exceeds the JSON parser's limits: "), text.substr(1, 80)
    )
    wrapped = F.when(
        F.ltrim(text, F.lit(_JSON_WHITE_SPACE)).startswith("{"),
        F.coalesce(
            parse_result, F.when(_exceeds_limits(text), F.raise_error(error_message))
        ),
    )
    # A generator stops the optimizer from inlining the parse into downstream filters and columns.
    parsed_df = df.select(
        "*",
        F.inline(
            F.array(F.struct(wrapped.alias("_sealed"), checksum.alias("_checksum")))
        ),
    )
    is_valid = get_value_at_path(F.col("_sealed"), [1], "string") == F.col("_checksum")
    document = F.when(is_valid, get_value_at_path(F.col("_sealed"), [0]))
    return parsed_df.withColumn(output_column, F.explode(F.array(document))).drop(
        "_sealed", "_checksum"
    )


def _exceeds_limits(text: Column) -> Column:
    """Return whether text has balanced brackets and exceeds a size, key, number or depth limit."""
    outside_strings = F.regexp_replace(text, _JSON_STRING_PATTERN, "")
    brackets = F.translate(
        F.regexp_replace(outside_strings, r"[^\[\]{}]++", ""), "{}", "[]"
    )
    is_balanced = 2 * F.length(F.replace(brackets, F.lit("]"))) == F.length(brackets)
    # Each pass strips the innermost nesting level; a typical document has no brackets left.
    n_passes = 8
    for _ in range(n_passes):
        brackets = F.replace(brackets, F.lit("[]"))
    return is_balanced & (
        (F.octet_length(text) > _MAX_BYTES)
        | text.rlike(rf'"[^"]{{{_MAX_KEY_LENGTH},}}+"\s*:')
        | outside_strings.rlike(f"[0-9.eE+-]{{{_MAX_NUMBER_LENGTH}}}")
        | (F.length(brackets) > 2 * (_MAX_DEPTH - n_passes))
    )


def get_value_at_path(
    document: Column, path: Path, data_type: str = "variant"
) -> Column:
    """Return the value at a path of keys and array indices, or null if missing or not castable."""
    json_path = "$"
    for segment in path:
        if isinstance(segment, int):
            json_path += f"[{segment}]"
        elif _PLAIN_KEY_PATTERN.fullmatch(segment):
            json_path += f".{segment}"
        else:
            document = F.try_variant_get(document, json_path, "map<string,variant>")[
                segment
            ]
            json_path = "$"
    return F.try_variant_get(document, json_path, data_type)


def get_number_at_path(document: Column, path: Path) -> Column:
    """Return the JSON number at a path, or null for other values such as ``true`` or ``"1.5"``."""
    return F.to_json(get_value_at_path(document, path)).try_cast("double")


def iter_leaf_fields(schema: StructType) -> Iterator[tuple[tuple[str, ...], DataType]]:
    """Recursively yield the path and data type of each non-struct field."""
    for field in schema:
        if isinstance(field.dataType, StructType):
            yield from (
                ((field.name, *path), dtype)
                for path, dtype in iter_leaf_fields(field.dataType)
            )
        else:
            yield (field.name,), field.dataType


def flatten(document: Column, schema: StructType) -> dict[str, Column]:
    """Return one column per leaf field of ``schema``, named by its path joined with ``_``.

    Missing values are null. A string field holding another JSON type is returned as compact JSON,
    with numbers in their shortest form and object keys sorted.
    """
    columns: dict[str, Column] = {}
    for path, dtype in iter_leaf_fields(schema):
        name = "_".join(path)
        if name in columns:
            raise ValueError(f"two fields of the schema flatten to {name!r}")
        if isinstance(dtype, DoubleType):
            columns[name] = get_number_at_path(document, path)
        else:
            columns[name] = get_value_at_path(document, path, dtype.simpleString())
    return columns
