"""Read a CSV file in parallel byte ranges, even when quoted fields contain line breaks.

A task cannot tell whether its range starts inside a quoted field. It therefore only groups lines into blocks and
tracks their quote parity and the number of record starts for both possible initial states. A running sum over each
file's ranges then resolves every range's actual quote state and first record number, so each block can be parsed
independently. Only fragments of records that span block boundaries are shuffled.
"""

import re
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    format_string,
    left,
    length,
    lit,
    max_by,
    octet_length,
    posexplode_outer,
    raise_error,
    regexp_extract_all,
    repeat,
    replace,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
)

from granary.operators.joins import broadcast_if_small, lookup
from granary.session import checkpoint_table

BLOCK_BYTES = 2**17

# Keep row groups small: Spark reads up to 4,096 rows per batch, which would be 512 MiB of blocks.
_BLOCK_WRITE_OPTIONS = {"parquet.block.row.count.limit": 64}

# Records larger than this are assumed to be caused by unbalanced quotes.
MAX_RECORD_BYTES = 2**27

# Cumulative state of the range before and after each block. `flips` is the quote parity. `begun` holds two counts of
# record starts: one assuming the range starts outside quotes, and one assuming it starts inside.
_BLOCK_SCHEMA = """
    file_path string, range_start bigint, block_no bigint, flips_before bigint, begun_before array<bigint>,
    flips bigint, begun array<bigint>, text string"""

# Matches one record, including quoted line breaks. Empty lines do not match.
_RECORD_PATTERN = r'(?!\r(?:\n|\z))(?:[^"\n]++|"[^"]*+")++'


def is_splittable_encoding(encoding: str) -> bool:
    """Return whether the encoding uses ASCII bytes for quotes and line breaks (true for UTF-8, false for UTF-16)."""
    try:
        return b'"\r\n'.decode(encoding) == '"\r\n'
    except (LookupError, UnicodeError):
        return False


def _blocks(spark: SparkSession, path: str, encoding: str) -> DataFrame:
    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        range_key = None
        block_no = 0
        quote_parity = 0
        record_counts = np.zeros(2, np.int64)
        for batch in batches:
            paths, range_starts, lines = batch.columns
            has_odd_quotes = pc.count_substring(lines, '"').to_numpy() % 2
            has_text = ~pc.is_in(lines, pa.array([b"", b"\r"], lines.type)).to_numpy(
                zero_copy_only=False
            )
            size_buckets = (
                np.cumsum(pc.binary_length(lines).to_numpy(), dtype=np.int64)
                // BLOCK_BYTES
            )
            block_keys = np.stack(
                [
                    paths.dictionary_encode().indices.to_numpy(),
                    range_starts.to_numpy(),
                    size_buckets,
                ]
            )
            blocks = []
            for start, end in pairwise(
                [
                    *np.flatnonzero(np.diff(block_keys, prepend=-1).any(axis=0)),
                    len(batch),
                ]
            ):
                if range_key != (
                    range_key := (paths[start].as_py(), range_starts[start].as_py())
                ):
                    block_no = 0
                    quote_parity = 0
                    record_counts = np.zeros(2, np.int64)
                start_state = *range_key, block_no, quote_parity, record_counts
                running_parity = (
                    np.cumsum(np.append(quote_parity, has_odd_quotes[start:end])) % 2
                )
                record_counts = record_counts + np.bincount(
                    running_parity[:-1][has_text[start:end]], minlength=2
                )
                block_no = block_no + 1
                quote_parity = int(running_parity[-1])
                content = pc.binary_join(
                    pa.ListArray.from_arrays([start, end], lines),
                    pa.scalar(b"\n", lines.type),
                )
                blocks.append(
                    (
                        *start_state,
                        quote_parity,
                        record_counts,
                        content[0].as_py().decode(encoding, "replace"),
                    )
                )
            yield pa.record_batch(
                [pa.array(column) for column in zip(*blocks, strict=True)],
                names=column_names,
            )

    column_names = [field.split()[0] for field in _BLOCK_SCHEMA.split(",")]
    lines = spark.read.text(path, lineSep="\n", recursiveFileLookup=True)
    lines_with_metadata = lines.select(
        "_metadata.file_path", "_metadata.file_block_start", col("value").cast("binary")
    )
    return checkpoint_table(
        lines_with_metadata.mapInArrow(build_blocks, _BLOCK_SCHEMA),
        _BLOCK_WRITE_OPTIONS,
    )


def _resolve_quote_state(blocks: DataFrame) -> DataFrame:
    """Add ``first_record_no`` and 0/1 flags for blocks that start (``continues``) or end (``leaves``) inside quotes."""
    preceding_ranges = (
        Window.partitionBy("file_path")
        .orderBy("range_start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    ranges = broadcast_if_small(
        blocks.groupBy("file_path", "range_start")
        .agg(max_by(struct("flips", "begun"), "block_no").alias("last"))
        .withColumn(
            "quoted",
            coalesce(F.sum("last.flips").over(preceding_ranges), lit(0)).cast("int")
            % 2,
        )
        .withColumn(
            "records_before",
            coalesce(F.sum(expr("last.begun[quoted]")).over(preceding_ranges), lit(0)),
        )
    )
    if (
        malformed := ranges.groupBy("file_path")
        .agg(F.sum("last.flips").alias("flips"))
        .filter("flips % 2 = 1")
        .first()
    ):
        raise ValueError(
            f"{malformed.file_path} has an unclosed quote, which would swallow the records after it"
        )
    return (
        lookup(blocks, ranges, ["file_path", "range_start"], "inner")
        .withColumn("continues", expr("int((quoted + flips_before) % 2)"))
        .withColumn("leaves", expr("int((quoted + flips) % 2)"))
        .withColumn(
            "first_record_no", expr("records_before + begun_before[quoted] - continues")
        )
    )


def _pieces(blocks: DataFrame) -> DataFrame:
    """Split blocks into records and record fragments, temporarily padding each block to balance its quotes."""
    padded_text = concat(
        repeat(lit('"'), "continues"), "text", repeat(lit('"'), "leaves")
    )
    matches = regexp_extract_all(padded_text, lit(_RECORD_PATTERN), 0)
    fragments = blocks.select("*", posexplode_outer(matches).alias("nth", "piece"))
    is_last = col("nth") == expr("begun[quoted] - begun_before[quoted] + continues - 1")
    left_padding = (col("nth") == 0).cast("int") * col("continues")
    right_padding = is_last.cast("int") * col("leaves")
    is_partial = left_padding + right_padding > 0
    unpadded_length = length("piece") - left_padding - right_padding
    return fragments.filter("nth IS NOT NULL").select(
        "file_path",
        (col("first_record_no") + col("nth")).alias("record_no"),
        struct("range_start", "block_no").alias("block"),
        is_partial.alias("is_part"),
        when(is_partial, substring("piece", left_padding + 1, unpadded_length))
        .otherwise(col("piece"))
        .alias("record"),
    )


def _with_fields(records: DataFrame, delimiter: str) -> DataFrame:
    """Add a ``fields`` array of raw values with quotes intact, or null if the record has text after a closing quote."""
    record = col("record")
    delimiter_pattern = re.escape(delimiter)
    unquoted_pattern = (
        rf"[^{delimiter_pattern}\n]*+"
        if len(delimiter) == 1
        else rf"(?:(?!{delimiter_pattern})[^\n])*+"
    )
    field_pattern = rf'\G("(?:[^"]++|"")*+"|(?!"){unquoted_pattern}){delimiter_pattern}'
    matches = regexp_extract_all(concat(record, lit(delimiter)), lit(field_pattern), 1)
    is_fully_parsed = octet_length(array_join("fields", delimiter)) == octet_length(
        record
    )
    error_message = format_string(
        "Record %d of %s has an unclosed quote, which swallows others",
        "record_no",
        "file_path",
    )
    record_without_cr = when(
        record.endswith("\r"), left(record, length(record) - 1)
    ).otherwise(record)
    return (
        records.withColumn("record", record_without_cr)
        .withColumn(
            "fields",
            when(record.contains('"'), matches).otherwise(
                split(record, delimiter_pattern)
            ),
        )
        .withColumn(
            "fields",
            when(is_fully_parsed, col("fields")).when(
                record.contains("\n"), raise_error(error_message)
            ),
        )
    )


def unquoted(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape doubled quotes. Unquoted fields are returned unchanged."""
    inner = substring(field, 2, length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )


class RangedCsv:
    """A parallel reader for the CSV files at a path, glob or URI.

    The encoding must satisfy :func:`is_splittable_encoding`, and records must end in LF or CRLF.

    ``headers`` holds the ``file_path`` and column ``names`` of each non-empty file. ``records`` holds each data
    record's ``file_path``, 1-based ``record_no``, raw ``record`` text and ``fields``. A stray quote raises an error if
    it would merge multiple lines. Gzip files are not splittable and are read as a single range.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        delimiter: str = ",",
        encoding: str = "utf-8",
    ) -> None:
        blocks = _resolve_quote_state(_blocks(spark, path, encoding))
        record_key = ["file_path", "record_no"]
        is_partial_or_header = col("is_part") | (col("record_no") == 0)
        boundary_blocks = blocks.filter(
            "continues = 1 OR leaves = 1 OR first_record_no = 0"
        )
        grouped_fragments = checkpoint_table(
            _pieces(boundary_blocks).filter(is_partial_or_header)
        ).groupBy(record_key)
        record_sizes = grouped_fragments.agg(
            (F.sum(octet_length("record") + 1) - 1).alias("size")
        )
        if oversized := record_sizes.filter(col("size") > MAX_RECORD_BYTES).first():
            raise ValueError(
                f"Record {oversized.record_no} of {oversized.file_path} has {oversized.size} bytes, or an unclosed quote"
            )
        sorted_fragments = sort_array(collect_list(struct("block", "record")))["record"]
        reassembled_df = grouped_fragments.agg(
            array_join(sorted_fragments, "\n").alias("record")
        )
        complete_df = (
            _pieces(blocks).filter(~is_partial_or_header).select(*record_key, "record")
        )

        headers = _with_fields(reassembled_df.filter("record_no = 0"), delimiter)
        self.headers = headers.select(
            "file_path", transform("fields", unquoted).alias("names")
        )
        self.records = _with_fields(
            complete_df.union(reassembled_df.filter("record_no > 0")), delimiter
        )
