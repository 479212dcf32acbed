import json

import pytest

from tallyhouse.operators.json_objects import with_json_object
from tallyhouse.operators.json_trees import (
    drop_sections,
    explode_shape_fields,
    explode_json_leaves,
    infer_json_shapes,
)
from tests.compare import collect_rows
from tests.tables import make_df

# These test inputs are intentionally invalid.
INVALID_JSON_OBJECTS = [
    None,
    "",
    "null",
    "7",
    '"a"',
    '[{"a": 1}]',
    '{"a": 1',
    '{"a": 1,}',
    '{"a": 01}',
    '{"a": NaN}',
    '{"a": "tab\there"}',
    '{"b": [1 2]}',
    "{'a': 1}",
    "{a: 1}",
    '{"a": 1} x',
    '{"a": 1}{"a": 2}',
    '{"a": 1},{"a": 2}',
    '{"a": 1}]',
    '{"a": 2},null],"x":[1',
    '{"a": 2},{}],"x":[1',
    '{"a": ' + "[" * 50_000,
    "<html></html>",
]
NESTING_DELIMITERS = [("[", "]"), ('{"a":', "}")]


@pytest.fixture
def documents(spark):
    return lambda *texts: make_df(spark, "id bigint, doc string", enumerate(texts))


def test_accepts_only_single_well_formed_json_object(documents):
    docs_df = documents(' \n{"a":\n1}\r\n', *INVALID_JSON_OBJECTS)
    parsed_df = with_json_object(docs_df, "doc", "a: string", "json")
    assert collect_rows(parsed_df.filter("json IS NOT NULL"), "id", "json.a") == [
        (0, "1")
    ]
    assert collect_rows(explode_json_leaves(docs_df, "doc"), "id", "value") == [
        (0, "1")
    ]


def test_type_mismatch_nulls_only_affected_field(documents):
    docs_df = documents(
        '{"user": [1, {"name": "x"}], "tags": {"a": 1}, "more": {}, "id": 7}'
    )
    schema = "user: struct<name: string>, tags: array<string>, id: string"
    assert collect_rows(with_json_object(docs_df, "doc", schema, "json"), "json.*") == [
        (None, None, "7")
    ]


def test_leaves_preserve_number_literals_and_do_not_explode_arrays(documents):
    text = (
        r'{"a": {"n": 1.50, "e": {}, "l": [{"x": 1}, 2]}, "s": "{\"é\": 1}", "t": true}'
    )
    assert collect_rows(explode_json_leaves(documents(text), "doc").drop("id")) == [
        ("a.l", "array", None, 2),
        ("a.n", "number", "1.50", None),
        ("s", "string", '{"é": 1}', None),
        ("t", "boolean", "true", None),
    ]


def test_promote_replaces_parent_with_child_or_null(documents):
    docs_df = documents(
        '{"a": {"b": {"c": 1}, "d": 2}}', '{"a": {"d": 2}}', '{"a": 5}', '{"b": 1}'
    )
    assert collect_rows(
        explode_json_leaves(docs_df, "doc", promote=("a", "b")), "id", "path", "kind"
    ) == [
        (0, "a.c", "number"),
        (1, "a", "null"),
        (2, "a", "null"),
        (3, "b", "number"),
    ]


def test_explode_leaves_handles_unpaired_surrogate(documents):
    assert collect_rows(
        explode_json_leaves(documents(r'{"a": "x\ud83c"}'), "doc"), "value"
    ) == [("x?",)]


def test_documents_with_same_fields_have_same_shape(documents):
    docs_df = documents(
        '{"a": {"b": 1}, "c": null}', '{"c": null, "a.b": 2, "a": {"b": 3}}'
    )
    shapes_df = infer_json_shapes(docs_df, "doc").groupBy("shape").count()
    fields_df = shapes_df.select(explode_shape_fields("shape"), "count")
    assert collect_rows(fields_df) == [("a.b", "number", 2), ("c", "null", 2)]


def test_drop_sections_removes_only_named_children_of_parent(documents):
    text = '{"A": 1, "p": {"A": null, "a": 1.10, "K": {"A": "1"}, "B": [1]}}'
    pruned_df = drop_sections(
        documents(text, '{"p": [{"A": 1}]}'), "doc", "p", ["A", "B", "C"]
    )
    first, second = collect_rows(pruned_df)
    assert first == (0, 2, "K,a", '{"A":1,"p":{"a":1.10,"K":{"A":"1"}}}')
    assert (*second[:3], json.loads(second[3])) == (1, 0, "", {"p": [{"A": 1}]})


def test_drop_sections_handles_deeply_nested_documents(documents):
    texts = [
        '{"p":' + left * 20_000 + "1" + right * 20_000 + "}"
        for left, right in NESTING_DELIMITERS
    ]
    pruned_df = drop_sections(documents(*texts), "doc", "p", ["A"])
    assert collect_rows(pruned_df, "id", "pruned_doc") == list(enumerate(texts))
