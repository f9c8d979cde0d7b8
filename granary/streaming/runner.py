"""Run Structured Streaming queries over a source table's files."""

import math
from collections.abc import Callable
from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from granary.filesystem import Folder
from granary.sinks.formats import FileFormat
from granary.sinks.output import Output
from granary.sources.tables import SCHEMAS, read_table, table_fingerprint, table_path

# Called with a micro-batch, the output location and the batch ID. The same batch is replayed after a
# failure, so handlers must be idempotent.
IncrementHandler = Callable[[DataFrame, Output, int], None]


class StreamingRun:
    """A single run of a streaming job, checkpointed under ``streams/<name>`` so the next run can resume."""

    def __init__(self, output: Output, name: str) -> None:
        self._output = output
        self._state = Output(output.spark, f"{output.path}/streams/{name}")

    def follow(self, input_dir: str, table_name: str, num_batches: int) -> DataFrame:
        """Read a table as a file stream, splitting its existing files into about ``num_batches`` micro-batches."""
        source_dir, file_count = self._arrivals(input_dir, table_name, num_batches)
        options = {
            "recursiveFileLookup": True,
            "maxFilesPerTrigger": max(math.ceil(file_count / num_batches), 1),
        }
        return (
            self._output.spark.readStream.schema(SCHEMAS[table_name])
            .options(**options)
            .parquet(source_dir)
        )

    def each_increment(
        self, stream_df: DataFrame, handler: IncrementHandler
    ) -> DataStreamWriter:
        """Return a ``foreachBatch`` writer that passes each micro-batch to ``handler``."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            handler(
                batch_df, Output(batch_df.sparkSession, self._output.path), batch_id
            )

        return stream_df.writeStream.foreachBatch(process_batch)

    def run(self, poll_seconds: int | None, **writers: DataStreamWriter) -> None:
        """Run the writers until all available files are processed or, if ``poll_seconds`` is set, until one fails."""
        trigger = (
            {"availableNow": True}
            if poll_seconds is None
            else {"processingTime": f"{poll_seconds} seconds"}
        )
        with ExitStack() as cleanup:
            active_queries = []
            for name, writer in writers.items():
                active_queries.append(
                    writer.trigger(**trigger).start(
                        checkpointLocation=f"{self._state.path}/{name}"
                    )
                )
                cleanup.callback(active_queries[-1].stop)
            while active_queries:
                active_queries = [
                    query
                    for query in active_queries
                    if not query.awaitTermination(timeout=1)
                ]

    def _arrivals(
        self, input_dir: str, table_name: str, num_batches: int
    ) -> tuple[str, int]:
        """Return the directory to stream from and its approximate file count.

        A table stored as a directory is streamed in place. Spark cannot stream a single file, so each new
        version of a single-file table is first split into multiple files in a staging table.
        """
        spark = self._output.spark
        path = table_path(input_dir, table_name)
        source_df = read_table(spark, input_dir, table_name)
        if not Folder(spark, path).is_file():
            return path, Folder(spark, path).file_count()
        staging_format = FileFormat(
            "parquet",
            {"maxRecordsPerFile": str(math.ceil(source_df.count() / num_batches))},
        )
        staging_table = self._state.table("arrivals", file_format=staging_format)
        staging_table.append(source_df, table_fingerprint(spark, input_dir, table_name))
        return f"{staging_table.path}/data", num_batches
