"""Read delimited files that may have different headers or be corrupt.

Spark's CSV reader maps columns by position and fails the whole job on a single truncated gzip file.
This module maps columns by each file's own header and quarantines unusable data with a reason. For large
files with a known layout, use :func:`granary.sources.files.read_csv`, which splits them across tasks.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_position,
    array_size,
    coalesce,
    col,
    explode,
    get,
    lit,
    map_filter,
    map_from_arrays,
    posexplode,
    size,
    sort_array,
    when,
)
from pyspark.sql.types import StructType

from granary.functions.columns import first_matching_label, quoted
from granary.functions.numbers import null_to_zero
from granary.functions.parsing import parse_as
from granary.functions.rules import all_not_null
from granary.functions.text import empty_to_null, replace_values
from granary.operators.schema import to_struct_type
from granary.sources.codecs import DELIMITER_NAMES, CsvLayout, csv_chunks
from granary.sources.landing import decode_files

# Limit on distinct header names. Files that exceed it have data where their header should be.
MAX_COLUMNS = 2000

_CHUNK_COLUMNS = {
    "is_decoded": "boolean",
    "delimiter": "string",
    "header": "array<string>",
    "first_record_no": "bigint",
    "records": "array<array<string>>",
}


def _missing_column_names(required: Sequence[str]) -> Column:
    return array_except(lit(list(required)).cast("array<string>"), "header")


def _duplicate_column_names() -> Column:
    duplicates = F.filter(
        "header", lambda name, position: array_position("header", name) <= position
    )
    return array_distinct(duplicates)


@dataclass(frozen=True)
class DelimitedFiles:
    """Parsed delimited files. Each row of ``chunks`` holds a few hundred records and their file's ``header``.

    A file is skipped if it cannot be decoded, has duplicate column names or lacks a ``required`` column. A record
    is rejected if its field count differs from the header's.
    """

    chunks: DataFrame
    required: Sequence[str] = ()

    def with_file_column(self, name: str, value: Column) -> "DelimitedFiles":
        """Add a column that is derived from a file's path or ``header`` and propagated to its records."""
        return DelimitedFiles(self.chunks.withColumn(name, value), self.required)

    def records(
        self,
        columns: Sequence[str],
        others: str | None = None,
        **dynamic_columns: Column,
    ) -> DataFrame:
        """Return the valid records as strings, with their file-level columns and ``record_no`` within the file.

        Empty or missing fields are null. ``others`` names a map column that collects all remaining fields.
        Each keyword argument adds a column whose header name varies by file and is resolved by the given
        expression.
        """
        header_names = {**{name: lit(name) for name in columns}, **dynamic_columns}
        positions = array(
            *(
                array_position("header", name).cast("int") - 1
                for name in header_names.values()
            )
        )
        records_df = self._exploded(self._usable().withColumn("_positions", positions))
        fields = [
            empty_to_null(get("_fields", col("_positions")[index])).alias(name)
            for index, name in enumerate(header_names)
        ]
        if others:
            field_map = map_from_arrays("header", "_fields")
            fields.append(
                map_filter(field_map, lambda name, _: ~name.isin(*columns)).alias(
                    others
                )
            )
        metadata_cols = [
            name
            for name in (*self.chunks.columns, "record_no")
            if name not in {*_CHUNK_COLUMNS, *header_names}
        ]
        return records_df.filter(size("_fields") == size("header")).select(
            *metadata_cols, *fields
        )

    def typed_records(self, schema: StructType | str) -> DataFrame:
        """Return :meth:`records` cast to ``schema``. Values that fail strict parsing become null."""
        fields = to_struct_type(schema)
        return self.records(fields.names).withColumns(
            {f.name: parse_as(quoted(f.name), f.dataType) for f in fields}
        )

    def column_names(self) -> list[str]:
        """Return the sorted, distinct column names across all valid files."""
        names = (
            self._usable().select(explode("header")).distinct().take(MAX_COLUMNS + 1)
        )
        if len(names) > MAX_COLUMNS:
            raise ValueError(
                f"The files' headers hold more than {MAX_COLUMNS} distinct names"
            )
        return sorted(name for (name,) in names)

    def skipped_files(self) -> DataFrame:
        """Return one row per skipped file, with the ``reason``."""
        files_df = self.chunks.filter(col("first_record_no") == 1)
        return files_df.select("file_path", self._file_fault().alias("reason")).filter(
            all_not_null("reason")
        )

    def quarantine(self) -> DataFrame:
        """Return the skipped files, plus the rejected records with their ``record_no`` and ``fields``."""
        rejected_df = self._exploded(self._usable()).filter(
            size("_fields") != size("header")
        )
        reason = when(size("_fields") < size("header"), "too_few_fields").otherwise(
            "too_many_fields"
        )
        records_df = rejected_df.select(
            "file_path",
            reason.alias("reason"),
            "record_no",
            col("_fields").alias("fields"),
        )
        return records_df.unionByName(self.skipped_files(), allowMissingColumns=True)

    def audit(self) -> DataFrame:
        """Return one row per file with its delimiter, header errors and malformed record count."""
        malformed = F.filter("records", lambda fields: size(fields) != size("header"))
        chunks_df = self.chunks.withColumn("header", coalesce("header", array()))
        file_stats_df = chunks_df.groupBy("file_path", "delimiter", "header").agg(
            null_to_zero(F.sum(array_size("records"))).alias("data_records"),
            null_to_zero(F.sum(array_size(malformed))).alias("malformed_records"),
        )
        missing = _missing_column_names(self.required)
        duplicates = _duplicate_column_names()
        return file_stats_df.select(
            "file_path",
            replace_values("delimiter", DELIMITER_NAMES).alias("delimiter"),
            size("header").alias("column_count"),
            array_join(sort_array(missing), ",").alias("missing_columns"),
            array_join(sort_array(duplicates), ",").alias("repeated_columns"),
            (size(missing) + size(duplicates) == 0).alias("is_valid"),
            "data_records",
            "malformed_records",
            (col("data_records") == 0).alias("no_rows_warning"),
        )

    def _file_fault(self) -> Column:
        skip_conditions = {
            "undecodable_file": ~col("is_decoded"),
            "repeated_column": size(array_distinct("header")) < size("header"),
            "missing_required_column": size(_missing_column_names(self.required)) > 0,
        }
        return first_matching_label(skip_conditions)

    def _usable(self) -> DataFrame:
        return self.chunks.filter(self._file_fault().isNull())

    @staticmethod
    def _exploded(chunks_df: DataFrame) -> DataFrame:
        records_df = chunks_df.select(
            "*", posexplode("records").alias("_index", "_fields")
        )
        return records_df.withColumn(
            "record_no", col("first_record_no") + col("_index")
        )


def read_delimited(
    files_df: DataFrame, layout: CsvLayout = CsvLayout(), required: Sequence[str] = ()
) -> DelimitedFiles:
    """Parse landed files into fields, parallelizing across files."""
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in _CHUNK_COLUMNS.items()
    )
    return DelimitedFiles(
        decode_files(files_df, partial(csv_chunks, layout=layout), schema), required
    )
