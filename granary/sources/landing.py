"""Landing zone utilities for DataFrames of files with ``file_path``, ``modified_at`` and binary ``content``."""

import re
from collections.abc import Callable, Iterable
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    desc,
    length,
    lit,
    regexp_extract,
    replace,
    substring,
    substring_index,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from granary.functions.columns import any_of
from granary.functions.dates import DayRange, in_window
from granary.functions.parsing import parse_date
from granary.functions.rules import matches
from granary.operators.ordering import with_row_number
from granary.operators.schema import to_struct_type
from granary.session import checkpoint, create_scratch_path, repartition_for_parallelism
from granary.sources import codecs
from granary.sources.file_tree import FileTree

DATE_PLACEHOLDER = "{date}"

_WILDCARDS = {"*": ".*", "?": ".", DATE_PLACEHOLDER: "[0-9]{8}"}


def list_files(
    spark: SparkSession,
    uri: str,
    pattern: str = "*",
    days: DayRange = DayRange(),
    skip_hidden: bool = False,
) -> DataFrame:
    """Load the files under a directory or Hadoop URI (``hdfs:``, ``s3a:``, ``ftp:``) as a landing table.

    Empty files are included. See :func:`filter_files` for ``pattern`` and ``days``. Both filters are applied to
    the listing, so excluded files are never opened. Matching files are staged as Parquet, so each is read only
    once regardless of how often the result is evaluated.
    """
    tree = FileTree(spark, uri)
    staging_path = create_scratch_path(spark)
    for _, files_df in tree.pieces(
        filter_files(tree.listing(skip_hidden=skip_hidden), pattern=pattern, days=days)
    ):
        files_df = files_df.select(
            concat(lit(tree.root), "file_path").alias("file_path"),
            "modified_at",
            "content",
        )
        files_df.write.mode("append").parquet(staging_path)
    return spark.read.schema(files_df.schema).parquet(staging_path)


def file_name() -> Column:
    """Return the basename of ``file_path``."""
    return substring_index("file_path", "/", -1)


def file_date() -> Column:
    """Parse the first eight consecutive digits of the file name as yyyyMMdd, returning null if invalid."""
    return parse_date(regexp_extract(file_name(), "[0-9]{8}", 0), ["yyyyMMdd"])


def filter_files(
    files_df: DataFrame, *folders: str, pattern: str = "*", days: DayRange = DayRange()
) -> DataFrame:
    """Return the files under any of ``folders`` whose name matches ``pattern`` and has a date within ``days``.

    In the pattern, ``*`` and ``?`` are wildcards and ``{date}`` is a placeholder for yyyyMMdd.
    """
    if folders:
        files_df = files_df.filter(
            any_of(col("file_path").startswith(f"{folder}/") for folder in folders)
        )
    if pattern != "*":
        parts = re.split(r"(\*|\?|\{date\})", pattern)
        files_df = files_df.filter(
            matches(
                file_name(),
                "(?s)" + "".join(_WILDCARDS.get(p, re.escape(p)) for p in parts),
            )
        )
    return files_df.filter(days.holds(file_date())) if days.is_bounded else files_df


def get_latest_files(
    files_df: DataFrame, since: datetime, limit: int | None = None
) -> DataFrame:
    """Return the files modified at or after ``since``, optionally keeping only the ``limit`` most recent."""
    recent_df = files_df.filter(in_window("modified_at", since, None))
    if limit is None:
        return recent_df
    latest_paths_df = (
        recent_df.orderBy(desc("modified_at"), "file_path")
        .limit(limit)
        .select("file_path")
    )
    return recent_df.join(latest_paths_df, "file_path", "left_semi")


def build_file_manifest(files_df: DataFrame) -> DataFrame:
    """Return one row per file with its folder, name, date, size, line count and recency rank within the folder.

    ``data_lines`` counts the physical lines after the header of .csv and .tsv files.
    """
    path = col("file_path")
    text = F.decode("content", "ISO-8859-1")
    newline_count = length("content") - length(replace(text, lit("\n")))
    has_trailing_newline = substring("content", -1, 1) == lit(b"\n")
    manifest_df = files_df.select(
        path,
        when(path.contains("/"), substring_index(path, "/", 1))
        .otherwise("")
        .alias("folder"),
        file_name().alias("file_name"),
        file_date().alias("file_date"),
        length("content").cast("bigint").alias("size_bytes"),
        "modified_at",
        when(
            path.endswith(".csv") | path.endswith(".tsv"),
            newline_count - has_trailing_newline.cast("int"),
        )
        .cast("bigint")
        .alias("data_lines"),
    )
    return with_row_number(
        checkpoint(manifest_df),
        [desc("modified_at"), "file_path"],
        "newest_rank",
        ["folder"],
    )


def decode_files(
    files_df: DataFrame, decode: Callable[[str, bytes], Iterable[dict]], schema: str
) -> DataFrame:
    """Replace each file's ``content`` with the rows decoded from it by a :mod:`granary.sources.codecs` function."""
    output_schema = StructType(
        [*files_df.drop("content").schema, *to_struct_type(schema)]
    )
    batch_decoder = partial(
        codecs.decode_batches, decode=decode, schema=to_arrow_schema(output_schema)
    )
    return repartition_for_parallelism(files_df).mapInArrow(
        batch_decoder, output_schema
    )


def unzip_member(
    archives_df: DataFrame, preferred: str | None = None, inflated: str = ""
) -> DataFrame:
    """Extract one member of each ZIP archive into ``content``: ``preferred`` if present, otherwise the first.

    Adds ``member_name``, or sets ``problem`` if no member can be extracted. If the member name does not end with
    ``inflated``, ``content`` keeps the archive bytes so a downstream reader can decompress them block by block.
    """
    decode = partial(codecs.zip_member, preferred=preferred, inflated=inflated)
    return decode_files(
        archives_df, decode, "member_name string, content binary, problem string"
    )
