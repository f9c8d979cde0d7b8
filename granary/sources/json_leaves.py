"""Flatten arbitrarily nested JSON documents inside Arrow tasks."""

import json
import re
import sys
from collections.abc import Iterable, Iterator
from itertools import islice
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Extended JSON types found in document store exports, mapped to the path of the string value in each wrapper.
EXTENDED_JSON_TYPES = {
    "id": ("$oid",),
    "date": ("$date",),
    "decimal": ("$numberDecimal",),
    "binary": ("$binary", "base64"),
}

LEAF_SCHEMA = (
    "field_path string, value_type string, text_value string, number_value double"
)
LEAVES_PER_BATCH = 20_000

Leaf = tuple[str, str, str | None, float | None]

_TYPES_BY_WRAPPER_KEY = {
    path[0]: type_name for type_name, path in EXTENDED_JSON_TYPES.items()
}
_WHITESPACE = re.compile(r"[ \t\n\r]*")
_CLOSING_BRACKETS = {list: "]", dict: "}"}


def _reject_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def decode_without_recursion(text: str, decoder: json.JSONDecoder) -> Any:
    """Decode JSON iteratively to avoid the recursion limit. ``decoder`` is used only for keys and scalars."""
    pos = _WHITESPACE.match(text).end()

    def consume(token: str) -> bool:
        nonlocal pos
        if matched := text.startswith(token, pos):
            pos = _WHITESPACE.match(text, pos + 1).end()
        return matched

    def read_value() -> Any:
        nonlocal pos
        if consume("["):
            return []
        if consume("{"):
            return {}
        scalar, end = decoder.raw_decode(text, pos)
        pos = _WHITESPACE.match(text, end).end()
        return scalar

    document = value = read_value()
    stack: list[list | dict] = []
    while True:
        if type(value) in _CLOSING_BRACKETS:
            stack.append(value)
        while stack and consume(_CLOSING_BRACKETS[type(stack[-1])]):
            stack.pop()
        if not stack and pos == len(text):
            return document
        if not stack or (stack[-1] and not consume(",")):
            raise ValueError(f"Unexpected text at {pos}")
        if isinstance(container := stack[-1], list):
            container.append(value := read_value())
        elif isinstance(key := read_value(), str) and consume(":"):
            container[key] = value = read_value()
        else:
            raise ValueError(f"No name before {pos}")


def _parse_extended_json_leaf(wrapper: dict) -> tuple[str, str, None] | None:
    type_name = (
        _TYPES_BY_WRAPPER_KEY.get(next(iter(wrapper))) if len(wrapper) == 1 else None
    )
    value = wrapper
    for key in EXTENDED_JSON_TYPES.get(type_name, ()):
        value = value.get(key) if isinstance(value, dict) else None
    return (type_name, value, None) if isinstance(value, str) else None


def leaves(document: dict[str, Any]) -> Iterator[Leaf]:
    """Yield the leaves of a parsed JSON object. All numbers must have been parsed as floats."""
    stack = [(0, key, value) for key, value in document.items()]
    path = []
    while stack:
        depth, segment, value = stack.pop()
        path[depth:] = [segment]
        if isinstance(value, str):
            yield "".join(path), "string", value, None
        elif isinstance(value, float):
            yield "".join(path), "number", None, value
        elif isinstance(value, bool):
            yield "".join(path), "boolean", json.dumps(value), None
        elif value is None:
            yield "".join(path), "null", None, None
        elif isinstance(value, list):
            stack += [
                (depth + 1, f"[{index}]", element)
                for index, element in enumerate(value)
            ]
        elif leaf := _parse_extended_json_leaf(value):
            yield "".join(path), *leaf
        else:
            stack += [(depth + 1, f".{key}", child) for key, child in value.items()]


def _decode_json(text: str, decoder: json.JSONDecoder) -> Any:
    try:
        return decoder.decode(text)
    except RecursionError:
        return decode_without_recursion(text, decoder)


def _to_arrow_array(values: tuple, data_type: pa.DataType) -> pa.Array:
    try:
        return pa.array(values, data_type)
    except UnicodeEncodeError:
        # JSON escapes can produce unpaired surrogates, which UTF-8 cannot encode.
        return pa.array(
            [text and text.encode(errors="replace") for text in values], data_type
        )


def _iter_keyed_leaves(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    decoder = json.JSONDecoder(parse_int=float, parse_constant=_reject_constant)
    for batch in batches:
        for key, text in zip(
            *(column.to_pylist() for column in batch.columns), strict=True
        ):
            try:
                document = _decode_json(text or "", decoder)
            except ValueError:
                continue
            if isinstance(document, dict):
                yield from ((key, *leaf) for leaf in leaves(document))


def leaf_batches(
    batches: Iterable[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Flatten (key, JSON text) rows into (key, leaf) rows, skipping anything that is not a JSON object."""
    keyed_leaves = _iter_keyed_leaves(batches)
    while rows := list(islice(keyed_leaves, LEAVES_PER_BATCH)):
        yield pa.RecordBatch.from_arrays(
            list(map(_to_arrow_array, zip(*rows, strict=True), schema.types)),
            schema=schema,
        )
