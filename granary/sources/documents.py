"""Parse, validate and flatten JSON documents, and extract their records."""

import uuid
from collections.abc import Callable, Mapping
from functools import cache, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    inline,
    isnull,
    lit,
    ltrim,
    octet_length,
    posexplode_outer,
    try_parse_json,
    try_validate_utf8,
    try_variant_get,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from granary.functions.columns import ColumnOrName, as_column, first_matching_label
from granary.functions.json_syntax import (
    SAFE_PARSE_BYTES,
    is_valid_json,
    prune_json,
    is_valid_json_prefix,
)
from granary.functions.json_values import (
    is_object,
    json_boolean,
    json_integer,
    json_list,
    json_number,
    json_object,
    json_string,
    member,
    cast_json,
)
from granary.operators.schema import to_struct_type
from granary.sources.json_leaves import LEAF_SCHEMA, EXTENDED_JSON_TYPES, leaf_batches

DOCUMENT = "document"

_PLAIN_TYPES: Mapping[str, Callable[[Column], Column]] = {
    "string": json_string,
    "integer": json_integer,
    "number": json_number,
    "boolean": json_boolean,
    "list": json_list,
    "object": json_object,
}

# Error codes for input that yields no document, or only a partial one.
MISSING = "missing_text"
INVALID = "invalid_json"
OVERSIZED = "oversized_json"

# The sentinels are random so that input data cannot forge them.
_END_MARK = uuid.uuid4().hex
_OVERSIZED_MARK = uuid.uuid4().hex


def _parse_with_sentinels(text: Column, *sentinels: str) -> Column:
    """Parse ``[text, *sentinels]`` to detect content after the first value, which Spark's parser otherwise ignores."""
    return try_parse_json(
        concat(
            lit("["),
            text,
            lit("".join(f',"{sentinel}"' for sentinel in sentinels) + "]"),
        )
    )


@cache
def _parse_single_value() -> Column:
    """Parse a single value in ``_text`` into ``[value, end sentinel]``, adding another sentinel if it is oversized."""
    text = col("_text")
    is_oversized = (octet_length(text) > SAFE_PARSE_BYTES) & is_valid_json(text)
    pruned = _parse_with_sentinels(prune_json(text), _END_MARK, _OVERSIZED_MARK)
    placeholder = _parse_with_sentinels(lit("null"), "", _OVERSIZED_MARK)
    return coalesce(
        _parse_with_sentinels(text, _END_MARK),
        when(is_oversized, coalesce(pruned, placeholder)),
    )


def with_document(
    df: DataFrame, text: ColumnOrName, error_col: str | None = None
) -> DataFrame:
    """Add the parsed ``document`` column, which is null unless the text is exactly one JSON value.

    Rows are parsed independently, and bad input never fails the job. ``error_col`` names an extra column that is null
    for fully parsed input, and otherwise :data:`MISSING`, :data:`INVALID` or :data:`OVERSIZED`. Oversized input is
    valid JSON that exceeds the parser's limits. Its document omits the oversized parts (see :func:`prune_json`),
    and is null only if the pruned value is still too large for a ``VARIANT``.

    Passing the result through ``explode`` keeps the optimizer from repeating the parse in every downstream filter.
    """
    parsed_df = df.withColumn("_text", as_column(text)).withColumn(
        "_wrapped", explode(array(_parse_single_value()))
    )
    end_sentinel, oversized_sentinel = (
        try_variant_get("_wrapped", f"$[{i}]", "string") for i in (1, 2)
    )
    has_document = end_sentinel.eqNullSafe(_END_MARK)
    was_pruned = oversized_sentinel.eqNullSafe(_OVERSIZED_MARK)
    new_cols = {
        DOCUMENT: when(has_document, try_variant_get("_wrapped", "$[0]", "variant"))
    }
    if error_col:
        new_cols[error_col] = first_matching_label(
            {MISSING: isnull("_text"), OVERSIZED: was_pruned, INVALID: ~has_document}
        )
    return parsed_df.withColumns(new_cols).drop("_text", "_wrapped")


def is_valid_json_text(error_col: ColumnOrName) -> Column:
    """Return whether the error code from :func:`with_document` indicates valid JSON, even if oversized."""
    return coalesce(as_column(error_col) == OVERSIZED, lit(True))


def classify_invalid_json(text: ColumnOrName, error_col: ColumnOrName) -> Column:
    """Classify text whose ``error_col`` is :data:`INVALID`. Other rows are not inspected and return null.

    The categories are ``blank``, ``markup`` (such as a proxy's error page), ``cut_off`` (valid JSON that was truncated)
    and otherwise ``malformed``. The first three indicate a transport failure; only the last points to the producer.
    """
    text = as_column(text)
    categories = {
        "blank": text.rlike(r"\A[ \t\n\r]*+\z"),
        "markup": text.rlike(r"\A[ \t\n\r]*+<"),
        "cut_off": is_valid_json_prefix(text),
    }
    return when(
        as_column(error_col) == INVALID, first_matching_label(categories, "malformed")
    )


def with_file_document(files_df: DataFrame, error_col: str | None = None) -> DataFrame:
    """Replace each landed file's ``content`` with its parsed JSON document. Malformed UTF-8 counts as invalid."""
    text = coalesce(try_validate_utf8(col("content").cast("string")), lit(""))
    decoded_df = files_df.withColumn("content", ltrim(text, lit("\N{BOM}")))
    return with_document(decoded_df, "content", error_col).drop("content")


def document_fields(schema: str) -> Column:
    """Expand the top-level ``document`` fields into columns in a ``select``, strictly cast to ``schema``."""
    return inline(array(cast_json(DOCUMENT, schema)))


def get_file_records(document: ColumnOrName = DOCUMENT) -> Column:
    """Return an array's elements, or an object as a single record. Any other value has no records."""
    return coalesce(json_list(document), when(is_object(document), array(document)))


def get_response_records(key: str, document: ColumnOrName = DOCUMENT) -> Column:
    """Return the records under ``key`` if present, else in the document. A non-array value is a single record."""
    payload = coalesce(member(document, key), document)
    return coalesce(json_list(payload), when(payload.isNotNull(), array(payload)))


def get_page_records(key: str, document: ColumnOrName = DOCUMENT) -> Column:
    """Return the elements of the top-level array, or of the array under ``key``. Any other value has no records."""
    return coalesce(json_list(document), json_list(member(document, key)))


def explode_records(df: DataFrame, records: Column, schema: str) -> DataFrame:
    """Return one row per record, with its 1-based ``item_no``, the raw ``record`` and its typed ``fields``."""
    exploded_df = df.select(
        "*", posexplode_outer(records).alias("item_no", "record")
    ).drop(DOCUMENT)
    record_cols = {"item_no": col("item_no") + 1, "fields": cast_json("record", schema)}
    return exploded_df.filter(col("item_no").isNotNull()).withColumns(record_cols)


def _has_type(value: Column, type_name: str) -> Column:
    if type_name in EXTENDED_JSON_TYPES:
        return json_string(member(value, *EXTENDED_JSON_TYPES[type_name])).isNotNull()
    if type_name in _PLAIN_TYPES:
        return _PLAIN_TYPES[type_name](value).isNotNull()
    raise ValueError(
        f"Unknown field type {type_name!r}; choose from {', '.join([*_PLAIN_TYPES, *EXTENDED_JSON_TYPES])}"
    )


def violations(required: Mapping[str, str], optional: Mapping[str, str]) -> Column:
    """Return the schema violations in ``document`` as comma-separated ``FIELD:missing`` and ``FIELD:type`` entries.

    A JSON null counts as present but of the wrong type. A non-object document returns only ``not_object``.
    """
    errors = []
    for name, type_name in {**required, **optional}.items():
        value = member(DOCUMENT, name)
        missing_error = f"{name}:missing" if name in required else None
        errors.append(
            when(value.isNull(), missing_error).when(
                ~_has_type(value, type_name), f"{name}:type"
            )
        )
    return when(is_object(DOCUMENT), concat_ws(",", *errors)).otherwise("not_object")


def flatten_documents(df: DataFrame, key_col: str, json_col: str) -> DataFrame:
    """Flatten JSON objects of any depth into one row per leaf, with a ``field_path`` such as ``refunds[0].amount``.

    An Extended JSON wrapper counts as one leaf. Spark's functions cannot recurse, and one pass per nesting level would
    let a single deep document stall the job, so each document is traversed once inside an Arrow task.
    """
    schema = StructType([df.schema[key_col], *to_struct_type(LEAF_SCHEMA)])
    return df.select(key_col, json_col).mapInArrow(
        partial(leaf_batches, schema=to_arrow_schema(schema)), schema
    )
