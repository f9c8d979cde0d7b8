"""Jobs that scan landing area files and dated catalogue files."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_contains, coalesce, col, desc, when

from granary.functions import parsing
from granary.functions.columns import first_matching_label, is_true, quoted
from granary.functions.dates import in_window
from granary.functions.numbers import MONEY_TYPE, to_money
from granary.functions.rules import all_not_null, null_or
from granary.jobs import REPORTING_TIME, job
from granary.operators.combine import union_by_name
from granary.operators.dedup import last_per_key
from granary.session import checkpoint, repartition_for_parallelism
from granary.sinks.formats import JSON
from granary.sinks.output import Output
from granary.sources.codecs import CsvLayout
from granary.sources.delimited import read_delimited
from granary.sources.documents import (
    explode_records,
    get_file_records,
    with_file_document,
)
from granary.sources.landing import (
    filter_files,
    build_file_manifest,
    get_latest_files,
    unzip_member,
)
from granary.sources.tables import read_table

# User schemas: one for the CSV files, and one for the JSON exports and the API.
USER_CSV_SCHEMA = (
    "user_id bigint, email string, full_name string, phone string, city string"
)
USER_JSON_SCHEMA = (
    "id bigint, name string, email string, phone string, address struct<city:string>"
)

USER_AND_SALES_COLUMNS = (
    "user_id",
    "email",
    "full_name",
    "phone",
    "city",
    "transaction_id",
    "customer_name",
    "product_name",
    "quantity",
    "price",
    "sale_date",
    "payment_method",
)

# Candidate names for a sales file's time column, in order of preference.
TIME_COLUMNS = ("sale_date", "timestamp", "date", "created_at", "updated_at")

# The parser for each field of a legacy stock file, in file order.
LEGACY_FIELD_PARSERS = {
    "product_id": parsing.parse_whole,
    "product_name": col,
    "category": col,
    "price": lambda column: parsing.parse_decimal(column, MONEY_TYPE),
    "stock": lambda column: parsing.parse_whole(column, "int"),
    "available": parsing.parse_boolean,
}


def _read_landing_files(
    spark: SparkSession, input_dir: str, *folders: str, pattern: str = "*"
) -> DataFrame:
    return filter_files(
        read_table(spark, input_dir, "landing_files"), *folders, pattern=pattern
    )


def _source_file() -> Column:
    return col("file_path").alias("source_file")


def json_user_columns() -> list[Column]:
    """Return the ``fields`` of a JSON user, aliased to the CSV column names."""
    aliases = {
        "id": "user_id",
        "name": "full_name",
        "email": "email",
        "phone": "phone",
        "address.city": "city",
    }
    return [col(f"fields.{field}").alias(name) for field, name in aliases.items()]


@job
def landing_file_manifest(spark: SparkSession, input_dir: str) -> DataFrame:
    """List every file in the landing area with its size, date, line count and rank by age within its folder."""
    return build_file_manifest(_read_landing_files(spark, input_dir))


@job
def csv_glob_union(
    spark: SparkSession,
    input_dir: str,
    folders: Sequence[str] = ("users", "sales"),
    pattern: str = "*.csv",
    columns: Sequence[str] = USER_AND_SALES_COLUMNS,
) -> DataFrame:
    """Union CSV files with different headers by column name, as strings, tagging each row with its source file.

    Unreadable files and malformed records are skipped. If ``columns`` is empty, every header column is read.
    """
    files = read_delimited(
        _read_landing_files(spark, input_dir, *folders, pattern=pattern)
    )
    columns = columns or files.column_names()
    return files.records(columns).select(_source_file(), *map(quoted, columns))


@job
def legacy_csv_scan(
    spark: SparkSession,
    input_dir: str,
    encoding: str = "windows-1251",
    delimiter: str = ";",
    skip_lines: int = 2,
    columns: Sequence[str] = (
        "product_id",
        "product_name",
        "price",
        "stock",
        "available",
    ),
) -> DataFrame:
    """Parse the legacy stock files, which have title lines, no header and a legacy encoding, into typed rows."""
    layout = CsvLayout(
        delimiter, encoding, skip_lines, names=tuple(LEGACY_FIELD_PARSERS)
    )
    records = read_delimited(
        _read_landing_files(spark, input_dir, "legacy"), layout
    ).records(columns)
    return records.select(
        _source_file(),
        *(LEGACY_FIELD_PARSERS[name](name).alias(name) for name in columns),
    )


@job
def sales_files_since_bookmark(
    spark: SparkSession, input_dir: str, bookmark: datetime = datetime(2025, 1, 1)
) -> DataFrame:
    """Extract the sales file records dated strictly after ``bookmark``.

    Each file's time column is detected by name. A file without one cannot be filtered, so all its records are kept.
    """
    time_column = first_matching_label(
        {name: array_contains("header", name) for name in TIME_COLUMNS}
    )
    files = read_delimited(
        _read_landing_files(spark, input_dir, "sales")
    ).with_file_column("time_column", time_column)
    return (
        files.records(["transaction_id"], record_date=col("time_column"))
        .select(
            _source_file(),
            "transaction_id",
            "time_column",
            parsing.parse_date("record_date").alias("record_date"),
        )
        .filter(
            null_or(
                "time_column",
                in_window("record_date", bookmark.date(), None, closed="neither"),
            )
        )
    )


@job
def json_files_scan(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flatten the JSON user exports, each an array or a single object, into rows.

    Files that are not entirely valid JSON produce no rows. They are listed in ``unparsable_json_files`` with a
    ``reason``, as are valid files containing an oversized part that could not be read.
    """
    exports = with_file_document(
        repartition_for_parallelism(_read_landing_files(spark, input_dir, "exports")),
        "reason",
    )
    unparsable = exports.filter(all_not_null("reason")).select(
        "file_path", "modified_at", "reason"
    )
    Output(spark, output_dir).save("unparsable_json_files", unparsable, JSON)
    users = explode_records(exports, get_file_records(), USER_JSON_SCHEMA)
    return users.select(
        _source_file(), "item_no", *json_user_columns()
    ).withColumnRenamed("city", "address_city")


@job
def zip_member_scan(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    member: str = "users.csv",
) -> DataFrame:
    """Read users from one CSV or JSON member of each ZIP archive: ``member`` if present, otherwise the first.

    Archives that are corrupt or empty, or whose member cannot be read, are listed in ``unreadable_archives``.
    A CSV member is decompressed block by block, so it may be far larger than a worker's memory.
    """
    member_name = col("member_name")
    members = checkpoint(
        unzip_member(
            _read_landing_files(spark, input_dir, "archives"), member, inflated=".json"
        )
    )
    is_csv = member_name.endswith(".csv")
    is_json = member_name.endswith(".json")
    csv_files = read_delimited(
        members.filter(is_csv), CsvLayout(delimiter=",", member=member)
    )
    documents = with_file_document(members.filter(is_json), "reason")

    error_reason = coalesce("problem", when(~is_csv & ~is_json, "unsupported_member"))
    unreadable = [
        members.select("file_path", error_reason.alias("reason")).filter(
            all_not_null("reason")
        ),
        csv_files.skipped_files(),
        documents.select("file_path", "reason").filter(all_not_null("reason")),
    ]
    Output(spark, output_dir).save(
        "unreadable_archives", union_by_name(unreadable).hint("rebalance"), JSON
    )

    json_users = explode_records(documents, get_file_records(), USER_JSON_SCHEMA)
    user_dfs = [
        csv_files.typed_records(USER_CSV_SCHEMA),
        json_users.select("file_path", member_name, *json_user_columns()),
    ]
    return union_by_name(user_dfs).select(
        _source_file(), member_name, "user_id", "email", "full_name"
    )


@job
def recent_user_files(
    spark: SparkSession,
    input_dir: str,
    as_of: datetime = REPORTING_TIME,
    days: int = 365,
    files: int | None = None,
) -> DataFrame:
    """Return the latest record per user from the user files modified no earlier than ``days`` before ``as_of``.

    Deduplication keeps the last record in the most recently modified file. ``files`` limits the scan to that many
    of the newest files.
    """
    recent_files = get_latest_files(
        _read_landing_files(spark, input_dir, "users"), as_of - timedelta(days), files
    )
    users = (
        read_delimited(recent_files)
        .typed_records(USER_CSV_SCHEMA)
        .filter(all_not_null("user_id"))
    )
    latest_users = last_per_key(
        users, ["user_id"], ["modified_at", "file_path", "record_no"]
    )
    return latest_users.select(
        "user_id", "email", "full_name", "phone", "city", _source_file(), "modified_at"
    )


@job
def recent_catalog_products(
    spark: SparkSession,
    input_dir: str,
    days: int = 7,
    files: int = 5,
    low_stock_below: int = 10,
) -> DataFrame:
    """Build the current product list from the latest catalogue files, and flag low stock.

    Reads up to ``files`` of the latest files, ignoring any more than ``days`` older than the newest, and keeps the
    latest record per product.
    """
    feed = read_table(spark, input_dir, "product_feed")
    latest_dates = [
        day
        for (day,) in feed.select("file_date")
        .distinct()
        .orderBy(desc("file_date"))
        .take(files)
    ]
    recent_df = feed.filter(
        col("file_date").isin(
            [day for day in latest_dates if (latest_dates[0] - day).days <= days]
        )
    )
    return last_per_key(
        recent_df.filter(all_not_null("product_id")),
        ["product_id"],
        ["file_date", "row_id"],
    ).select(
        "product_id",
        "file_date",
        "product_name",
        "category",
        to_money("price").alias("price"),
        "stock_quantity",
        is_true(col("stock_quantity") < low_stock_below).alias("low_stock"),
    )
