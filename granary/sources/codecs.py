"""Byte-level decoding that Spark has no built-in function for: decompression and CSV tokenization.

These steps run inside Arrow tasks, one file at a time. All downstream processing is left to Spark.
"""

import csv
import gzip
import io
import itertools
import lzma
import re
import sys
import zipfile
import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import IO, TextIO

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import csv as arrow_csv
from pyspark import cloudpickle

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

AUTO_DETECT = "detect"

# Candidate delimiters for auto-detection, in tie-breaking order.
DELIMITER_NAMES = {",": "comma", ";": "semicolon", "\t": "tab", "|": "pipe"}

BLOCK_CHARACTERS = 2**20
RECORDS_PER_CHUNK = 500
ROWS_PER_BATCH = 100

_DECODING_ERRORS = (
    ValueError,
    OSError,
    EOFError,
    RuntimeError,
    zlib.error,
    zipfile.BadZipFile,
    lzma.LZMAError,
)


@dataclass(frozen=True)
class CsvLayout:
    """Format options for delimited files. Assumes standard CSV quoting and treats .gz files as gzip.

    ``delimiter`` defaults to tab for .tsv files and comma otherwise; :data:`AUTO_DETECT` picks the most frequent
    candidate in the first line. ``names`` supplies column names for headerless files. If ``member`` is set, every
    file is read as a ZIP archive, using that member if present and the first member otherwise.
    """

    delimiter: str | None = None
    encoding: str = "utf-8"
    skip_lines: int = 0
    names: tuple[str, ...] | None = None
    replace_bad_bytes: bool = False
    member: str | None = None


def _resolve_delimiter(path: str, first_line: str, layout: CsvLayout) -> str:
    if layout.delimiter == AUTO_DETECT:
        return max(DELIMITER_NAMES, key=first_line.count)
    return layout.delimiter or (
        "\t" if path.removesuffix(".gz").endswith(".tsv") else ","
    )


class _EmptyArchiveError(zipfile.BadZipFile):
    """Raised when a valid ZIP archive has no members."""


def _open_member(content: bytes, preferred: str | None) -> IO[bytes]:
    archive = zipfile.ZipFile(io.BytesIO(content))
    if not (names := archive.namelist()):
        raise _EmptyArchiveError
    return archive.open(preferred if preferred in names else names[0])


def _open_text(path: str, content: bytes, layout: CsvLayout) -> TextIO:
    if layout.member is not None:
        stream = _open_member(content, layout.member)
    else:
        stream = (
            gzip.GzipFile(fileobj=io.BytesIO(content))
            if path.endswith(".gz")
            else io.BytesIO(content)
        )
    return io.TextIOWrapper(
        stream,
        layout.encoding,
        "replace" if layout.replace_bad_bytes else "strict",
        newline="",
    )


def _drain_stream(stream: IO) -> None:
    while stream.read(BLOCK_CHARACTERS):
        pass


def _is_decodable(path: str, content: bytes, layout: CsvLayout) -> bool:
    try:
        _drain_stream(_open_text(path, content, layout))
    except _DECODING_ERRORS:
        return False
    return True


def _record_pattern(delimiter: str) -> str:
    """Build a regex for one record, excluding its line terminator. Only a leading quote opens a quoted field."""
    field_pattern = rf'(?:"(?:[^"]++|"")*+"?+)?+[^{re.escape(delimiter)}\r\n]*+'
    return f"{field_pattern}(?:{re.escape(delimiter)}{field_pattern})*+"


def _iter_record_blocks(start: str, stream: TextIO, delimiter: str) -> Iterator[str]:
    """Yield ``start`` and the rest of ``stream`` in blocks aligned to record boundaries."""
    records_regex = re.compile(rf"(?:{_record_pattern(delimiter)}[\r\n])*+")
    block = start + stream.read(BLOCK_CHARACTERS)
    while next_block := stream.read(max(BLOCK_CHARACTERS, len(block) // 2)):
        if end := (
            records_regex.match(block).end()
            if '"' in block
            else max(map(block.rfind, "\r\n")) + 1
        ):
            yield block[:end]
        block = block[end:] + next_block
    yield block


def _fields(record: str, delimiter: str) -> list[str]:
    csv.field_size_limit(2**31 - 1)
    return next(csv.reader(io.StringIO(record, newline=""), delimiter=delimiter), [])


def _split_unquoted(block: str, delimiter: str) -> pa.ListArray:
    """Split unquoted lines into fields. Avoids the CSV reader, whose startup cost dominates for small files."""
    lines = pc.split_pattern(
        pa.array([block.replace("\r", "\n")], pa.string()), "\n"
    ).values
    return pc.split_pattern(
        lines.filter(pc.binary_length(lines).cast(pa.bool_())), delimiter
    )


def _split_quoted(block: str, delimiter: str, width: int) -> pa.ListArray:
    """Parse records with Arrow's CSV reader, falling back to Python for those whose field count is not ``width``."""
    names = list(map(str, range(width)))
    content = f"\n{block}".encode()
    ragged_rows = {}

    def handle_invalid_row(row: arrow_csv.InvalidRow) -> str:
        ragged_rows[row.number - 1] = _fields(row.text, delimiter)
        return "skip"

    table = arrow_csv.read_csv(
        pa.BufferReader(content),
        arrow_csv.ReadOptions(
            column_names=names, use_threads=False, block_size=len(content) + 1
        ),
        arrow_csv.ParseOptions(
            delimiter=delimiter,
            newlines_in_values=True,
            invalid_row_handler=handle_invalid_row,
        ),
        arrow_csv.ConvertOptions(
            column_types=dict.fromkeys(names, pa.string()), check_utf8=False
        ),
    )
    column_major = pa.concat_arrays(
        [column.combine_chunks() for column in table.columns]
    )
    row_major = column_major.take(
        np.arange(len(column_major)).reshape(width, -1).T.ravel()
    )
    records = pa.ListArray.from_arrays(
        np.arange(len(table) + 1, dtype=np.int32) * width, row_major
    )
    if not ragged_rows:
        return records
    ragged_offsets = np.arange(len(ragged_rows))
    order = np.insert(
        np.arange(len(table)),
        np.array(list(ragged_rows)) - ragged_offsets,
        len(table) + ragged_offsets,
    )
    return pa.concat_arrays(
        [records, pa.array(ragged_rows.values(), records.type)]
    ).take(order)


def csv_chunks(path: str, content: bytes, layout: CsvLayout) -> Iterator[dict]:
    """Yield a file's records in chunks. Every file yields at least one chunk, even if it cannot be decoded.

    The file is decompressed and decoded in two streaming passes, because corruption at the end of the file must be
    detected before any record is emitted.
    """
    if not _is_decodable(path, content, layout):
        yield {"first_record_no": 1, "is_decoded": False}
        return
    stream = _open_text(path, content, layout)
    lines = itertools.islice(
        itertools.chain([stream.readline().removeprefix("\N{BOM}")], stream),
        layout.skip_lines,
        None,
    )
    first_line = next((line for line in lines if line.strip("\r\n")), "")
    delimiter = _resolve_delimiter(path, first_line, layout)
    header, record_count = layout.names, 0
    for block in _iter_record_blocks(first_line, stream, delimiter):
        if header is None:
            end = re.match(_record_pattern(delimiter), block).end()
            header = _fields(block[:end], delimiter)
            block = block[end:]
        file_metadata = {"is_decoded": True, "delimiter": delimiter, "header": header}
        width = max(len(header), 1)
        records = (
            _split_quoted(block, delimiter, width)
            if '"' in block
            else _split_unquoted(block, delimiter)
        )
        for start in range(0, len(records), RECORDS_PER_CHUNK):
            chunk = records.slice(start, RECORDS_PER_CHUNK)
            yield {
                **file_metadata,
                "first_record_no": record_count + start + 1,
                "records": chunk,
            }
        record_count += len(records)
    if not record_count:
        yield {**file_metadata, "first_record_no": 1, "records": records}


def zip_member(
    path: str, content: bytes, preferred: str | None, inflated: str
) -> Iterator[dict]:
    """Yield the ``preferred`` ZIP member (or the first), or an error code if the archive is empty or corrupt.

    The member is decompressed into memory only if its name ends with the ``inflated`` suffix. Otherwise it is
    validated in a streaming pass and the original archive bytes are yielded.
    """
    try:
        member = _open_member(content, preferred)
        if member.name.endswith(inflated):
            content = member.read()
        _drain_stream(member)
        yield {"member_name": member.name, "content": content}
    except _EmptyArchiveError:
        yield {"problem": "empty_archive"}
    except _DECODING_ERRORS:
        yield {"problem": "broken_archive"}


def _to_arrow_array(values: list, data_type: pa.DataType) -> pa.Array:
    """Convert values to an Arrow array. Nested Arrow arrays are concatenated without converting their elements."""
    if not (arrays := [value for value in values if isinstance(value, pa.Array)]):
        return pa.array(values, data_type)
    offsets = list(
        itertools.accumulate(
            (0 if value is None else len(value) for value in values), initial=0
        )
    )
    return pa.ListArray.from_arrays(offsets, pa.concat_arrays(arrays)).cast(data_type)


def decode_batches(
    batches: Iterable[pa.RecordBatch],
    decode: Callable[[str, bytes], Iterable[dict]],
    schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    """Apply ``decode`` to each file's path and content, passing the other columns through."""

    def iter_decoded_rows() -> Iterator[dict]:
        for batch in batches:
            for metadata, content in zip(
                batch.drop_columns("content").to_pylist(), batch["content"], strict=True
            ):
                yield from (
                    {**metadata, **row}
                    for row in decode(metadata["file_path"], content.as_py())
                )

    rows = iter_decoded_rows()
    while batch_rows := list(itertools.islice(rows, ROWS_PER_BATCH)):
        columns = [
            _to_arrow_array([row.get(field.name) for row in batch_rows], field.type)
            for field in schema
        ]
        yield pa.RecordBatch.from_arrays(columns, schema=schema)
