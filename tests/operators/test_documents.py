"""Tests for JSON parsing and flattening. The malformed documents are synthetic."""

import json
from unittest.mock import patch

import pyarrow as pa
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barolake.operators.json_walk import explode_leaf_values, explode_scalar_paths
from barolake.operators.nested import get_value_at_path, flatten, parse_json_objects
from tests.comparison import assert_same_rows

VALID_JSON_OBJECTS = ['{"a":1}', ' \n{"a": 1}\t', '{"a":0,"a":1}', '{"\\u0061":1}']
INVALID_JSON_OBJECTS = [
    None,
    "",
    "[]",
    '[{"a":1}]',
    "null",
    '{"a":1',
    '{"a":1,}',
    "{'a':1}",
    '{"a":NaN}',
    '{"a":1} x',
    '{"a":1}}',
    '{"a":1}]',
    '{"a":1},2',
    '{"a":1}{"a":2}',
]


def make_bodies_df(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "id int, body string")


def read(spark, texts, *columns):
    parsed_df = parse_json_objects(
        make_bodies_df(spark, texts), F.col("body"), "document"
    )
    return [tuple(row) for row in parsed_df.orderBy("id").select(*columns).collect()]


def test_both_parsers_require_single_well_formed_object(spark):
    texts = VALID_JSON_OBJECTS + INVALID_JSON_OBJECTS
    expected = [(1,)] * len(VALID_JSON_OBJECTS) + [(None,)] * len(INVALID_JSON_OBJECTS)
    assert (
        read(spark, texts, get_value_at_path(F.col("document"), ["a"], "int"))
        == expected
    )
    leaves_df = explode_leaf_values(make_bodies_df(spark, texts), "body").select(
        "id", "field_path", "number_value"
    )
    assert_same_rows(leaves_df, [(n, "a", 1.0) for n in range(len(VALID_JSON_OBJECTS))])


@pytest.mark.parametrize(
    "member",
    [
        '"a":"' + "x" * 21_000_000 + '"',
        f'"a":{"[" * 1100}{"]" * 1100}',
        f'"a":{"9" * 5000}',
        f'"{"k" * 60_000}":1',
    ],
    ids=["text", "depth", "number", "key"],
)
def test_document_exceeding_parser_limit_raises_unless_truncated(spark, member):
    complete_df = make_bodies_df(spark, [f"{{{member}}}"])
    for parsed_df in (
        parse_json_objects(complete_df, F.col("body"), "document"),
        explode_leaf_values(complete_df, "body"),
    ):
        with pytest.raises(PySparkException, match="parser's limits"):
            parsed_df.collect()
    assert read(spark, [f"{{{member}"], F.col("document").isNull()) == [(True,)]


def test_type_mismatch_does_not_affect_other_fields(spark):
    cases = {
        '{"a":{"n":1e2,"s":"x"}}': (100.0, "x"),
        '{"a":{"n":"1.5","s":1.5}}': (None, "1.5"),
        '{"a":{"n":true,"s":{ "k": [1, null] }}}': (None, '{"k":[1,null]}'),
        '{"a":{"n":1,"n":"n/a","s":null}}': (None, None),
        '{"a":[{"n":1}]}': (None, None),
        '{"A":{"n":1}}': (None, None),
    }
    columns = flatten(
        F.col("document"), StructType.fromDDL("a struct<n double, s string>")
    )
    assert list(columns) == ["a_n", "a_s"]
    assert read(spark, list(cases), *columns.values()) == list(cases.values())


def test_get_value_at_path_handles_special_characters_in_keys(spark):
    value = get_value_at_path(F.col("document"), ['a."b?', 1, "c"], "int")
    assert read(spark, ['{"a.\\"b?":[0,{"c":5}]}'], value) == [(5,)]


def test_flatten_rejects_column_name_collisions(spark):
    with pytest.raises(ValueError, match="a_b"):
        flatten(F.col("document"), StructType.fromDDL("a_b string, a struct<b string>"))


def test_explode_leaf_values_preserves_arrays_and_keeps_last_value_per_path(spark):
    text = '{"a.b":1,"a":{"b":"é\\ud800","e":{}},"t":true,"z":null,"l":[1,[2]]}'
    assert_same_rows(
        explode_leaf_values(make_bodies_df(spark, [text]), "body").drop("id"),
        [
            ("a.b", "string", "é?", None, None, None),
            ("t", "boolean", "true", None, None, None),
            ("z", "null", None, None, None, None),
            ("l", "array", None, None, 2, "[1,[2]]"),
        ],
    )


def test_explode_scalar_paths_traverses_arrays_and_deep_nesting(spark):
    nested_json = '{"d":' * 200 + "1" + "}" * 200
    assert_same_rows(
        explode_scalar_paths(
            make_bodies_df(spark, ['{"l":[1,2.5,[{"x":null}],[],"s"]}', nested_json]),
            "body",
        ),
        [
            (0, "l[]", "number"),
            (0, "l[]", "string"),
            (0, "l[][].x", "null"),
            (1, ".".join("d" * 200), "number"),
        ],
    )


def test_large_arrow_batch_is_chunked_without_losing_leaves(spark):
    values = [f"{n:04}" * 1000 for n in range(2000)]
    texts = [json.dumps({"a": value}) for value in values] + ["{}"]
    batch = pa.record_batch(
        {"id": pa.array(range(len(texts)), pa.int32()), "body": texts}
    )
    df = make_bodies_df(spark, [])
    with patch.object(type(df), "mapInArrow") as map_in_arrow:
        explode_leaf_values(df, "body")
    chunks = list(map_in_arrow.call_args.args[0](iter([batch])))
    assert max(chunk.nbytes for chunk in chunks) < batch.nbytes / 8
    leaves = pa.Table.from_batches(chunks).to_pydict()
    assert list(zip(leaves["id"], leaves["text_value"])) == list(enumerate(values))
