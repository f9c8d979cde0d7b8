"""Jobs that ingest filesystem directories, either into the landing table or as typed records from large CSV files."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, lit, sha2

from granary.jobs import job
from granary.session import small_table
from granary.sinks.formats import JSON
from granary.sinks.merge import compact, delete_and_insert
from granary.sinks.output import Output
from granary.sources.file_tree import LISTING_SCHEMA, FileTree
from granary.sources.files import MALFORMED, read_csv_with_record_numbers


@job
def ingest_folder(
    spark: SparkSession,
    uri: str,
    output_dir: str,
    pattern: str = "*",
    skip_hidden: bool = False,
) -> DataFrame:
    """Ingest new and changed files under a directory or URI into ``landing_files``, and return its file metadata.

    A file is ingested if its name matches ``pattern`` and its path is new or its size or modification time has
    changed. Its raw bytes are upserted by path. ``skip_hidden`` excludes names that start with a dot or an underscore,
    or that indicate an upload in progress. ``output_dir`` can then be used as the input directory of any file job.

    Change detection uses only the file listing, and only the daily partitions holding replaced files are rewritten.
    Completed runs are logged in ``landing_runs``. An interrupted run can be restarted and ingests the remaining files.
    Files of 2 GiB or more do not fit in the table; the run stores all other files, then fails with an error naming
    the oversized file.
    """
    output = Output(spark, output_dir)
    tree = FileTree(spark, uri)
    table = output.daily_table(
        "landing_files", "modified_at", rebalance=not tree.is_mounted
    )
    run_log = output.table("landing_runs")
    listing = tree.listing(pattern, skip_hidden)
    existing_files = (
        table.read().select(listing.columns)
        if table.exists()
        else small_table(spark, [], LISTING_SCHEMA)
    )
    run_no = run_log.writes() + 1
    for batch in tree.pieces(
        listing.join(existing_files, listing.columns, "left_anti")
    ):
        replaced_files = existing_files.join(batch.listing, "file_path", "left_semi")
        delete_and_insert(
            table,
            replaced_files,
            batch.files.withColumn("run_no", lit(run_no)),
            ["file_path"],
        )
    ingested_files = table.read().filter(col("run_no") == run_no)
    run_metrics = (
        lit(run_no).alias("run_no"),
        count("*").alias("files"),
        F.sum("size_bytes").alias("size_bytes"),
    )
    compact(run_log, run_log.append(ingested_files.agg(*run_metrics)))
    digest = sha2("content", 256).alias("content_sha256")
    return table.read().select(
        "file_path", "run_no", "modified_at", "size_bytes", digest
    )


@job
def load_csv_files(
    spark: SparkSession,
    path: str,
    output_dir: str,
    columns: str,
    table: str = "csv_records",
    delimiter: str = ",",
    encoding: str = "utf-8",
) -> DataFrame:
    """Load a CSV file, directory, glob or URI of any size into a typed ``table``, and return the written data.

    ``columns`` is a DDL schema of the columns to load, such as ``"id bigint, note string"``. Quoted fields may contain
    line breaks, and large files are still split across tasks. Every row includes its ``file_path`` and its
    ``record_no`` within that file. Records whose field count differs from the header's are written to
    ``<table>_malformed``. A missing file raises an error.
    """
    output = Output(spark, output_dir)
    observation = Observation()
    records = read_csv_with_record_numbers(spark, path, columns, delimiter, encoding)
    is_malformed = isnotnull(MALFORMED)
    observed_df = records.observe(
        observation, count_if(is_malformed).alias("malformed")
    )
    loaded_df = output.save(table, observed_df.filter(~is_malformed).drop(MALFORMED))
    malformed_df = records.filter(is_malformed).select(
        "file_path", "record_no", col(MALFORMED).alias("record")
    )
    output.save(
        f"{table}_malformed",
        malformed_df if observation.get["malformed"] else malformed_df.limit(0),
        JSON,
    )
    return loaded_df
