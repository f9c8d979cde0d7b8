"""Read large files with a known layout from a path, glob or Hadoop URI, splitting them across tasks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_size,
    coalesce,
    col,
    count,
    get,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    size,
    struct,
    when,
)
from pyspark.sql.types import IntegralType, StringType, StructField, StructType

from granary.functions.columns import quoted
from granary.functions.parsing import parse_whole
from granary.functions.text import empty_to_null, strip
from granary.operators.joins import broadcast_if_small, lookup
from granary.operators.ordering import with_row_number
from granary.operators.schema import (
    MissingColumnsError,
    to_struct_type,
    flatten_structs,
    require_columns,
)
from granary.operators.validation import ValidationResult
from granary.session import checkpoint, checkpoint_table
from granary.sources.csv_ranges import RangedCsv, is_splittable_encoding, unquoted

ROW_ID = "row_id"

# Column holding the raw text of records whose field count differs from the header's; null for all other records.
MALFORMED = "_malformed_record"


def _read_raw_by_byte_ranges(
    spark: SparkSession,
    path: str,
    required: Sequence[str],
    optional: Sequence[str],
    delimiter: str,
    encoding: str,
) -> DataFrame:
    """Read each record's position (``_place``) and requested fields. Omit optional columns that no file has."""
    ranged_csv = RangedCsv(spark, path, delimiter, encoding)
    names = [*required, *optional]
    positions = array(
        *(
            coalesce(array_position("names", name), lit(0)).cast("int") - 1
            for name in names
        )
    )
    headers_df = ranged_csv.headers.select(
        "file_path", size("names").alias("width"), positions.alias("places")
    )
    headers_df = broadcast_if_small(headers_df)
    paths_missing_column = [
        when(col("places")[i] < 0, col("file_path")) for i in range(len(names))
    ]
    missing_stats = headers_df.agg(
        *(
            struct(F.min(file), count(file) == count("*"))
            for file in paths_missing_column
        )
    ).first()
    raw_cols = []
    for i, (name, (example_file, missing_from_all)) in enumerate(
        zip(names, missing_stats, strict=True)
    ):
        if example_file and name in required:
            raise MissingColumnsError(f"{example_file} lacks the column {name}")
        if name in required or not missing_from_all:
            raw_cols.append(
                empty_to_null(unquoted(get("fields", col("places")[i]))).alias(name)
            )
    malformed = when(
        ~array_size("fields").eqNullSafe(col("width")), col("record")
    ).alias(MALFORMED)
    records_df = lookup(ranged_csv.records, headers_df, ["file_path"], "inner")
    return records_df.select(
        struct("file_path", "record_no").alias("_place"), malformed, *raw_cols
    )


def _read_raw_with_spark_reader(
    spark: SparkSession,
    path: str,
    required: Sequence[str],
    delimiter: str,
    encoding: str,
    multi_line: bool,
) -> DataFrame:
    """Read each record's position (``_place``) and all fields with Spark's reader. The files must share a header."""
    options = {
        "header": True,
        "sep": delimiter,
        "encoding": encoding,
        "escape": '"',
        "multiLine": multi_line,
    }
    header_df = spark.read.options(**options).csv(path)
    require_columns(header_df, required, path)
    if multi_line:
        options["unescapedQuoteHandling"] = "RAISE_ERROR"
    string_schema = StructType(
        [StructField(name, StringType()) for name in (*header_df.columns, MALFORMED)]
    )
    reader = spark.read.schema(string_schema).options(
        **options, enforceSchema=False, columnNameOfCorruptRecord=MALFORMED
    )
    position = struct(
        "_metadata.file_path",
        "_metadata.file_block_start",
        monotonically_increasing_id(),
    )
    # Spark only detects a wrong field count when it parses all columns, so parse once and checkpoint the result.
    return checkpoint(reader.csv(path).withColumn("_place", position))


def _cast_field(field: StructField) -> Column:
    text = quoted(field.name)
    data_type = field.dataType.simpleString()
    is_integral = isinstance(field.dataType, IntegralType)
    return (
        parse_whole(strip(text), data_type) if is_integral else text.try_cast(data_type)
    ).alias(field.name)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    delimiter: str = ",",
    encoding: str = "utf-8",
    multi_line: bool = False,
    allow_missing: bool = False,
) -> ValidationResult:
    """Read CSV files that share a header, selecting the schema's columns by name.

    A missing file raises an error, as does a missing column unless ``allow_missing`` is set, which omits it. Lines
    with the wrong field count are rejected, and values that cannot be cast become null. Rows get a ``row_id``
    in read order unless the files already have one.

    By default each line is one record, so corruption only affects that line. With ``multi_line``, quoted fields may
    contain line breaks, and an unescaped quote fails the job. Either way, files are split across tasks unless they are
    encoded in UTF-16 or UTF-32.
    """
    fields = [field for field in to_struct_type(schema) if field.name != ROW_ID]
    names = [field.name for field in fields]
    required, optional = ([], [*names, ROW_ID]) if allow_missing else (names, [ROW_ID])
    if multi_line and is_splittable_encoding(encoding):
        raw_df = checkpoint_table(
            _read_raw_by_byte_ranges(
                spark, path, required, optional, delimiter, encoding
            )
        )
    else:
        raw_df = _read_raw_with_spark_reader(
            spark, path, required, delimiter, encoding, multi_line
        )
    valid_df = raw_df.filter(isnull(MALFORMED))
    numbered_df = (
        valid_df
        if ROW_ID in valid_df.columns
        else with_row_number(valid_df, ["_place"], ROW_ID)
    )
    present_fields = [field for field in fields if field.name in valid_df.columns]
    return ValidationResult(
        numbered_df.select(
            col(ROW_ID).cast("bigint"), *map(_cast_field, present_fields)
        ),
        raw_df.filter(isnotnull(MALFORMED)).select(
            "_place.file_path", col(MALFORMED).alias("line")
        ),
    )


def read_csv_with_record_numbers(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    delimiter: str = ",",
    encoding: str = "utf-8",
) -> DataFrame:
    """Read each data record's ``file_path``, 1-based ``record_no``, typed columns and :data:`MALFORMED` text.

    Like :func:`read_csv` with ``multi_line``, but records are numbered per file to avoid a global sort.
    """
    fields = to_struct_type(schema)
    if is_splittable_encoding(encoding):
        raw_df = _read_raw_by_byte_ranges(
            spark, path, fields.names, [], delimiter, encoding
        )
        record_no = col("_place.record_no")
    else:
        raw_df = _read_raw_with_spark_reader(
            spark, path, fields.names, delimiter, encoding, multi_line=True
        )
        raw_df = with_row_number(
            raw_df.withColumn("_file", col("_place.file_path")),
            ["_place"],
            "_number",
            ["_file"],
        )
        record_no = col("_number")
    return raw_df.select(
        "_place.file_path",
        record_no.alias("record_no"),
        *map(_cast_field, fields),
        MALFORMED,
    )


def read_json(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    json_lines: bool = False,
) -> DataFrame:
    """Read JSON files into flat rows: one per array element, object or line.

    Nested fields become columns such as ``address_city``. Without a schema, Spark infers one in an extra pass.
    """
    return flatten_structs(
        spark.read.json(path, schema, multiLine=not json_lines, mode="FAILFAST")
    )
