"""Declared schemas and readers for the shop's source tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, xxhash64

from granary.filesystem import Folder
from granary.operators.schema import to_struct_type, conform_to_schema, require_columns
from granary.session import repartition_for_parallelism
from granary.sinks.table import StoredTable

SCHEMAS = {
    # One snapshot per customer per extract.
    "shop_customers": """
        customer_id bigint, first_name string, last_name string, email string, phone string, address string,
        city string, country string, customer_segment string, registration_date timestamp_ntz,
        extracted_at timestamp_ntz""",
    # One snapshot per order per extract.
    "shop_orders": """
        order_id bigint, customer_id bigint, order_date timestamp_ntz, total_amount decimal(10,2),
        status string, payment_method string, shipping_address string, created_at timestamp_ntz,
        extracted_at timestamp_ntz""",
    # One row per order line item.
    "order_items": """
        item_id bigint, order_id bigint, product_id bigint, quantity int, unit_price decimal(10,2),
        total_price decimal(10,2), created_at timestamp_ntz""",
    # One row per line of a dated catalogue file.
    "product_feed": """
        row_id bigint, file_date date, product_id bigint, product_name string, category string,
        price decimal(10,2), stock_quantity int, brand string, available boolean, supplier_id string""",
    # One row per review document.
    "feedback_docs": """
        feedback_id string, customer_id bigint, order_id bigint, rating decimal(3,2), comment_text string,
        feedback_date timestamp_ntz, category string, verified_purchase boolean, status string,
        tags array<string>""",
    # One row per delivery of a site event, so events may be duplicated.
    "web_events": """
        event_id string, user_id bigint, event_type string, event_date string, event_timestamp timestamp_ntz,
        page string, session_id string, metadata struct<browser:string,device:string,country:string>""",
    # One row per line of an external system's customer file.
    "customers_raw": """
        row_id bigint, customer_id bigint, email string, full_name string, age int, city string,
        gender string, phone string, registration_date date""",
    # One row per line of the same external system's order file.
    "orders_raw": """
        row_id bigint, order_id bigint, customer_id bigint, product_id bigint, quantity int,
        price decimal(10,2), amount decimal(10,2), status string, order_date string, delivery_date string""",
    # One row per record of a customer table that stores its attributes as strings.
    "customers_text": """
        row_id bigint, customer_id string, first_name string, last_name string, email string, phone string,
        registration_date string, last_purchase_date string, total_purchases string,
        total_amount_spent string, age string, city string, country string, created_at timestamp_ntz""",
    # One row per ingested document or API response.
    "raw_payloads": """
        payload_id bigint, source_name string, source_type string, extraction_date timestamp_ntz,
        request_id bigint, page_no int, page_cursor string, body string""",
    # One row per landing zone file, with its binary content.
    "landing_files": "file_path string, modified_at timestamp_ntz, content binary",
    # One row per scheduled task attempt.
    "task_runs": """
        run_id bigint, dag_id string, task_id string, execution_date timestamp_ntz, status string,
        duration_seconds int, records_processed int, target_table string""",
    # One catalogue API response per page fetch attempt.
    "api_replies": "reply_id bigint, request_id bigint, page_no int, status_code int, body string",
}

# Optional source columns and the SQL expressions that derive them when missing.
DERIVABLE_COLUMNS = {"order_items": {"total_price": "unit_price * quantity"}}


def table_path(input_dir: str, name: str) -> str:
    """Return the path of a source table's Parquet file or directory."""
    return f"{str(input_dir).rstrip('/')}/{name}.parquet"


def _find_stored_table(
    spark: SparkSession, input_dir: str, name: str
) -> StoredTable | None:
    if Folder(spark, str(input_dir) or "/").has(f"{name}.parquet"):
        return None
    table = StoredTable(spark, f"{input_dir}/{name}")
    return table if table.exists() else None


def read_as_stored(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read a source table without enforcing its schema. Also supports tables written to ``input_dir`` by a job."""
    table = _find_stored_table(spark, input_dir, name)
    return table.read() if table else spark.read.parquet(table_path(input_dir, name))


def table_folders(spark: SparkSession, input_dir: str, name: str) -> list[str]:
    """Return the root paths of a source table's data files."""
    table = _find_stored_table(spark, input_dir, name)
    return table.folders() if table else [table_path(input_dir, name)]


def table_size(spark: SparkSession, input_dir: str, name: str) -> int:
    """Return a source table's storage size in bytes."""
    return Folder(spark, table_path(input_dir, name)).size_bytes()


def table_fingerprint(spark: SparkSession, input_dir: str, name: str) -> str:
    """Return a fingerprint for use as a load ID. It is stable as long as the table's files are unchanged."""
    file_hashes_df = read_as_stored(spark, input_dir, name).select(
        xxhash64(
            "_metadata.file_path",
            "_metadata.file_size",
            "_metadata.file_modification_time",
        ).alias("file")
    )
    return f"{name}:{file_hashes_df.distinct().agg(bit_xor('file')).first()[0]}"


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read a source table with its declared schema. Raises if the table or a required column is missing."""
    source_df = read_as_stored(spark, input_dir, name)
    schema = to_struct_type(SCHEMAS[name])
    if source_df.schema.simpleString() == schema.simpleString():
        return source_df
    derivable_columns = DERIVABLE_COLUMNS.get(name, {})
    require_columns(
        source_df,
        [column for column in schema.names if column not in derivable_columns],
        name,
    )
    derived_columns = {
        column: F.expr(expr)
        for column, expr in derivable_columns.items()
        if column not in source_df.columns
    }
    return conform_to_schema(source_df.withColumns(derived_columns), schema)


def read_payloads(spark: SparkSession, input_dir: str, source_name: str) -> DataFrame:
    """Read one source's raw documents or API responses, repartitioned for parallel parsing."""
    return repartition_for_parallelism(
        read_table(spark, input_dir, "raw_payloads").filter(
            col("source_name") == source_name
        )
    )
