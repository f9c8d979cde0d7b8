"""Schema validation, schema alignment and type conversion."""

from collections.abc import Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegralType,
    LongType,
    NumericType,
    StringType,
    StructType,
    TimestampNTZType,
)

from granary.functions import parsing
from granary.functions.columns import quoted
from granary.functions.text import strip
from granary.session import small_table


class MissingColumnsError(ValueError):
    """Raised when a table is missing required columns."""


class SchemaIssue(NamedTuple):
    """A mismatch between a table's actual and expected schemas."""

    severity: str
    column_name: str
    message: str


ISSUE_SCHEMA = "severity string, column_name string, message string"

# Type aliases accepted by convert_types.
TYPE_NAMES: Mapping[str, DataType] = {
    "int": LongType(),
    "float": DoubleType(),
    "str": StringType(),
    "bool": BooleanType(),
    "date": DateType(),
    "datetime": TimestampNTZType(),
}


def to_struct_type(schema: StructType | str) -> StructType:
    """Return the schema as a ``StructType``, parsing it if it is a DDL string."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def require_columns(
    df: DataFrame, columns: Iterable[str], table_name: str = "The table"
) -> None:
    """Raise :class:`MissingColumnsError` unless ``df`` has all the columns."""
    if missing := [column for column in columns if column not in df.columns]:
        raise MissingColumnsError(
            f"{table_name} lacks the columns {', '.join(missing)}"
        )


def check_schema(
    df: DataFrame,
    required: Iterable[str],
    expected_types: Mapping[str, str] | None = None,
) -> list[SchemaIssue]:
    """Compare a table with what is expected of it. A missing column is an error, another type a warning."""
    actual_types = dict(df.dtypes)
    issues = [
        SchemaIssue("error", name, "the column is missing")
        for name in required
        if name not in actual_types
    ]
    for name, expected in (expected_types or {}).items():
        if actual_types.get(name, expected) != expected:
            issues.append(
                SchemaIssue(
                    "warning", name, f"expected {expected}, found {actual_types[name]}"
                )
            )
    return issues


def describe_columns(df: DataFrame) -> DataFrame:
    """Return one row per top-level column, with its position, name, type and nullability."""
    rows = [
        (position, field.name, field.dataType.simpleString(), field.nullable)
        for position, field in enumerate(df.schema, start=1)
    ]
    return small_table(
        df.sparkSession,
        rows,
        "position int, column_name string, data_type string, nullable boolean",
    )


def conform_to_schema(
    df: DataFrame, schema: StructType | str, renames: Mapping[str, str] | None = None
) -> DataFrame:
    """Select, reorder and cast columns to match ``schema`` exactly. Missing columns are filled with null."""
    df = df.withColumnsRenamed(dict(renames)) if renames else df
    actual_types = dict(df.dtypes)
    columns = []
    for field in to_struct_type(schema):
        value = quoted(field.name) if field.name in actual_types else lit(None)
        type_matches = actual_types.get(field.name) == field.dataType.simpleString()
        columns.append(
            value if type_matches else value.cast(field.dataType).alias(field.name)
        )
    return df.select(columns)


def _convert_value(
    value: Column, source_type: DataType, target_type: DataType
) -> Column:
    text = strip(value.cast("string"))
    match target_type:
        case StringType():
            return value.cast(target_type)
        case IntegralType() if isinstance(source_type, NumericType):
            return when(value % 1 == 0, value.try_cast(target_type))
        case IntegralType():
            return parsing.parse_whole(text, target_type.simpleString())
        case DoubleType():
            return parsing.parse_decimal(text, exponent=True)
        case DateType() if isinstance(source_type, StringType):
            return parsing.parse_date(text, parsing.MIXED_DATE_FORMATS)
        case DateType() | TimestampNTZType():
            return parsing.parse_local_time(text).cast(target_type)
    return parsing.parse_as(text, target_type)


def convert_types(df: DataFrame, types: Mapping[str, DataType | str]) -> DataFrame:
    """Convert manually entered columns to the given Spark types or :data:`TYPE_NAMES` aliases.

    Surrounding whitespace is ignored, ``4.0`` parses as an integer, and dates may use mixed formats. Invalid
    values become null without failing the job or affecting the rest of the column.
    """
    require_columns(df, types)
    if unknown := [
        dtype
        for dtype in types.values()
        if isinstance(dtype, str) and dtype not in TYPE_NAMES
    ]:
        raise ValueError(
            f"Unknown types {', '.join(unknown)}; choose from {', '.join(TYPE_NAMES)}"
        )
    targets = {name: TYPE_NAMES.get(dtype, dtype) for name, dtype in types.items()}
    return df.withColumns(
        {
            name: _convert_value(col(name), df.schema[name].dataType, targets[name])
            for name in types
        }
    )


def flatten_structs(df: DataFrame, separator: str = "_") -> DataFrame:
    """Recursively flatten struct columns, so that ``address.city`` becomes ``address_city``."""

    def flatten_field(value: Column, name: str, data_type: DataType) -> list[Column]:
        if not isinstance(data_type, StructType):
            return [value.alias(name)]
        nested = (
            flatten_field(value[f.name], f"{name}{separator}{f.name}", f.dataType)
            for f in data_type
        )
        return [leaf for leaves in nested for leaf in leaves]

    return df.select(
        [
            leaf
            for f in df.schema
            for leaf in flatten_field(quoted(f.name), f.name, f.dataType)
        ]
    )
