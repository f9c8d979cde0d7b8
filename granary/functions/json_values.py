"""Strictly typed access to JSON values stored as ``VARIANT``.

``from_json`` and ``variant_get`` coerce types, accepting the number 5 as the string "5" and vice versa.
These functions return null on a type mismatch, without affecting sibling values.
"""

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    schema_of_variant,
    struct,
    substring_index,
    transform,
    try_to_binary,
    try_variant_get,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    IntegralType,
    StringType,
    StructType,
    TimestampNTZType,
    VariantType,
)

from granary.functions.columns import ColumnOrName, as_column
from granary.functions.parsing import parse_decimal, parse_instant


def member(value: ColumnOrName, *keys: str) -> Column:
    """Extract the value at a key path. A missing key returns SQL null; an explicit JSON null is preserved."""
    return try_variant_get(
        value, "$" + "".join(f'["{key}"]' for key in keys), "variant"
    )


def json_list(value: ColumnOrName) -> Column:
    """Return the elements of a JSON array, or null for any other type."""
    return try_variant_get(value, "$", "array<variant>")


def json_object(value: ColumnOrName) -> Column:
    """Return a JSON object as a map, or null for any other type."""
    return try_variant_get(value, "$", "map<string,variant>")


def is_object(value: ColumnOrName) -> Column:
    """Check whether the value is a JSON object, without inspecting its members."""
    return try_variant_get(value, "$", "struct<>").isNotNull()


def _extract_scalar(
    value: ColumnOrName, allowed_types: Collection[str], data_type: str
) -> Column:
    variant_type = substring_index(schema_of_variant(value), "(", 1)
    return when(
        variant_type.isin(*allowed_types), try_variant_get(value, "$", data_type)
    )


def json_string(value: ColumnOrName) -> Column:
    """Return an unescaped JSON string, or null for any other type."""
    return _extract_scalar(value, ["STRING"], "string")


def json_integer(value: ColumnOrName) -> Column:
    """Return a 64-bit integer written without a fraction or exponent, or null for any other value."""
    return _extract_scalar(value, ["BIGINT"], "bigint")


def json_number(value: ColumnOrName) -> Column:
    """Return a JSON number as a double, or null for any other type."""
    return _extract_scalar(value, ["BIGINT", "DECIMAL", "DOUBLE"], "double")


def json_boolean(value: ColumnOrName) -> Column:
    """Return a JSON boolean, or null for any other type."""
    return _extract_scalar(value, ["BOOLEAN"], "boolean")


def cast_json(value: ColumnOrName, schema: DataType | str) -> Column:
    """Recursively cast a JSON value to a schema. Missing fields and type mismatches become null.

    Types that JSON lacks are read from the Extended JSON wrappers used in document store exports:
    ``$numberDecimal`` for decimals, ``$date`` for timestamps (as UTC) and ``$binary`` for bytes.
    """
    value = as_column(value)
    data_type = DataType.fromDDL(schema) if isinstance(schema, str) else schema
    match data_type:
        case StructType(fields=fields):
            return struct(
                *(
                    cast_json(member(value, f.name), f.dataType).alias(f.name)
                    for f in fields
                )
            )
        case ArrayType(elementType=element_type):
            return transform(
                json_list(value), lambda element: cast_json(element, element_type)
            )
        case StringType():
            return json_string(value)
        case IntegralType():
            return json_integer(value).try_cast(data_type.simpleString())
        case DoubleType():
            return json_number(value)
        case BooleanType():
            return json_boolean(value)
        case DecimalType():
            text = json_string(member(value, "$numberDecimal"))
            return parse_decimal(text, data_type.simpleString(), exponent=True)
        case TimestampNTZType():
            return parse_instant(json_string(member(value, "$date")))
        case BinaryType():
            return try_to_binary(
                json_string(member(value, "$binary", "base64")), lit("base64")
            )
        case VariantType():
            return value
    raise TypeError(f"JSON has no values of type {data_type.simpleString()}")
