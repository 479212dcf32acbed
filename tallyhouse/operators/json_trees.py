"""Traversing and editing JSON documents with an unknown schema.

Spark's JSON functions need a fixed depth, and its variant type normalises numbers (``1.0`` comes
back as ``1``). These operators therefore decode each document in Python, in Arrow batches.
Nesting depth is unlimited. Rows that are not valid JSON objects are dropped, unless stated otherwise.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Callable, Collection, Iterable, Iterator
from json.scanner import py_make_scanner
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

# Serialise the helpers below with the task, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_LEAF_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "kind": pa.string(),
        "value": pa.string(),
        "array_length": pa.int32(),
    }
)
_SHAPE_SCHEMA = pa.schema({"shape": pa.string()})
_PRUNED_SCHEMA = pa.schema(
    {
        "removed_count": pa.int32(),
        "kept_sections": pa.string(),
        "pruned_doc": pa.string(),
    }
)
_PATH_MAP_TYPE = pa.map_(pa.string(), pa.string())
_FIELDS_SCHEMA = pa.schema(
    {"kinds": _PATH_MAP_TYPE, "values": _PATH_MAP_TYPE, "_invalid": pa.string()}
)


class _RawJson(str):
    """JSON text that is serialised verbatim. In a decoded document, it represents a number."""


_JSON_KINDS = {
    str: "string",
    _RawJson: "number",
    bool: "boolean",
    list: "array",
    type(None): "null",
}


def explode_json_leaves(
    df: DataFrame, json_col: str, promote: tuple[str, str] | None = None
) -> DataFrame:
    """Explode `json_col` into one row per leaf (non-object) value. Arrays are not exploded.

    Replaces the column with the dotted ``path``, ``kind``, scalar ``value`` and ``array_length``.
    If `promote` is (key, child), that top-level key's value is first replaced by its child.
    """

    def to_rows(document: dict) -> Iterator[tuple]:
        if promote:
            promote_child(document, *promote)
        for path, value in _iter_leaves(document):
            kind = _JSON_KINDS[type(value)]
            if kind == "array":
                yield path, kind, None, len(value)
            else:
                yield path, kind, _encode(value) if kind == "boolean" else value, None

    return _flat_map_documents(df, json_col, to_rows, _LEAF_SCHEMA)


def infer_json_shapes(df: DataFrame, json_col: str) -> DataFrame:
    """Replace `json_col` with ``shape``, a signature of the document's field paths and types.

    There are far fewer shapes than fields, so group by it before calling `explode_shape_fields`.
    """

    def to_rows(document: dict) -> Iterator[tuple]:
        fields = {
            (path, _JSON_KINDS[type(value)]) for path, value in _iter_leaves(document)
        }
        yield (json.dumps(sorted(fields)),)

    return _flat_map_documents(df, json_col, to_rows, _SHAPE_SCHEMA)


def explode_shape_fields(shape_col: str) -> Column:
    """Explode a column from `infer_json_shapes` into one row per distinct ``path`` and ``kind``."""
    pairs = F.from_json(shape_col, "array<array<string>>")
    fields = F.transform(
        pairs, lambda pair: F.struct(pair[0].alias("path"), pair[1].alias("kind"))
    )
    return F.inline(fields)


def drop_sections(
    df: DataFrame, json_col: str, parent: str, names: Collection[str]
) -> DataFrame:
    """Remove the named children of the top-level key `parent`, leaving the rest unchanged.

    Replaces `json_col` with ``removed_count``, ``kept_sections`` (the remaining children's names,
    sorted and comma-separated) and ``pruned_doc``.
    """

    def to_rows(document: dict) -> Iterator[tuple]:
        removed_count, remaining_names = drop_children(document, parent, names)
        yield removed_count, ",".join(sorted(remaining_names)), _encode(document)

    return _flat_map_documents(df, json_col, to_rows, _PRUNED_SCHEMA)


def with_json_fields(
    df: DataFrame, json_col: str, edit_fn: Callable[[dict], None]
) -> DataFrame:
    """Apply `edit_fn` to each document and add ``kinds`` and ``values`` maps keyed by dotted path.

    Strings are stored as is and other values as JSON text; arrays are not flattened. If the input
    is not a JSON object, the maps are null and `json_col` is retained; otherwise it is set to null.
    """

    def to_rows(document: dict) -> Iterator[tuple]:
        edit_fn(document)
        leaves = dict(_iter_leaves(document)).items()
        kinds = [(path, _JSON_KINDS[type(value)]) for path, value in leaves]
        values = [
            (path, _encode(leaf) if isinstance(leaf, (bool, list)) else leaf)
            for path, leaf in leaves
        ]
        yield kinds, values, None

    flattened_df = _flat_map_documents(
        df, json_col, to_rows, _FIELDS_SCHEMA, invalid=lambda text: [(None, None, text)]
    )
    return flattened_df.withColumnRenamed("_invalid", json_col)


def get_nested_value(node: Any, *keys: str) -> Any:
    """Return the value at the path `keys` in nested objects, or None if it is missing."""
    for key in keys:
        node = node.get(key) if isinstance(node, dict) else None
    return node


def promote_child(document: dict, key: str, child: str) -> None:
    """If the top-level `key` exists, replace its value with its `child`, or null if there is none."""
    if key in document:
        document[key] = get_nested_value(document, key, child)


def drop_children(
    document: dict, parent: str, names: Collection[str]
) -> tuple[int, list[str]]:
    """Remove children of a top-level key. Returns the number removed and the remaining names."""
    children = document[parent] if isinstance(document.get(parent), dict) else {}
    removed = [children.pop(name) for name in names if name in children]
    return len(removed), list(children)


def _flat_map_documents(
    df: DataFrame,
    json_col: str,
    to_rows: Callable[[dict], Iterable[tuple]],
    added_schema: pa.Schema,
    invalid: Callable[[str | None], Iterable[tuple]] = lambda text: (),
) -> DataFrame:
    """Flat-map each document with `to_rows`, replacing `json_col` with the `added_schema` columns."""
    passthrough_schema = df.drop(json_col).schema

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            source_indices, rows = [], []
            for source_index, text in enumerate(batch[json_col].to_pylist()):
                document = _decode(text or "")
                new_rows = list(
                    to_rows(document) if isinstance(document, dict) else invalid(text)
                )
                source_indices += [source_index] * len(new_rows)
                rows += new_rows
            if rows:
                passthrough_cols = (
                    batch.select(passthrough_schema.names).take(source_indices).columns
                )
                added_cols = [
                    _to_arrow(*column) for column in zip(zip(*rows), added_schema.types)
                ]
                yield pa.record_batch(
                    passthrough_cols + added_cols,
                    names=passthrough_schema.names + added_schema.names,
                )

    return df.mapInArrow(
        process_batches,
        StructType([*passthrough_schema, *from_arrow_schema(added_schema)]),
    )


def _decode(text: str) -> Any:
    """Decode JSON of any nesting depth, returning None if it is invalid."""
    decoder = json.JSONDecoder(
        parse_int=_RawJson, parse_float=_RawJson, parse_constant=_reject_constant
    )
    try:
        try:
            return decoder.decode(text)
        except RecursionError:
            # The slower pure-Python scanner recurses on the heap, so its limit can be raised safely.
            sys.setrecursionlimit(max(sys.getrecursionlimit(), 2 * len(text) + 1000))
            decoder.scan_once = py_make_scanner(decoder)
            return decoder.decode(text)
    except ValueError:
        return None


def _reject_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def _iter_leaves(document: dict) -> Iterator[tuple[str, Any]]:
    stack = [("", document)]
    while stack:
        prefix, node = stack.pop()
        for key, value in node.items():
            if isinstance(value, dict):
                stack.append((f"{prefix}{key}.", value))
            else:
                yield prefix + key, value


def _encode(value: Any) -> str:
    parts, stack = [], [value]
    while stack:
        node = stack.pop()
        if isinstance(node, dict):
            brackets = "{}"
            members = [(f"{json.dumps(key)}:", child) for key, child in node.items()]
        elif isinstance(node, list):
            brackets = "[]"
            members = [("", child) for child in node]
        else:
            parts.append(node if isinstance(node, _RawJson) else json.dumps(node))
            continue
        parts.append(brackets[0])
        stack.append(_RawJson(brackets[1]))
        for index, (prefix, member) in reversed(list(enumerate(members))):
            stack += [member, _RawJson(f",{prefix}" if index else prefix)]
    return "".join(parts)


def _to_arrow(values: tuple, data_type: pa.DataType) -> pa.Array:
    try:
        return pa.array(values, data_type)
    except UnicodeEncodeError:
        return pa.array(_replace_surrogates(values), data_type)


def _replace_surrogates(value: Any) -> Any:
    """Replace lone surrogates with "?", as Spark does. JSON allows them but UTF-8 does not."""
    if isinstance(value, (list, tuple)):
        return type(value)(map(_replace_surrogates, value))
    return value.encode(errors="replace") if isinstance(value, str) else value
