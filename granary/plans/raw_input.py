"""Reader for raw upstream data, delivered as either a source table or CSV files."""

from pyspark.sql import DataFrame

from granary.sinks.formats import JSON
from granary.sinks.output import Output
from granary.sources.files import read_csv
from granary.sources.tables import SCHEMAS, read_as_stored, read_table


def read_raw(
    output: Output,
    input_dir: str,
    name: str,
    csv_path: str | None,
    delimiter: str,
    encoding: str,
    multi_line: bool,
    allow_missing: bool = False,
) -> DataFrame:
    """Read a source table, or CSV files if ``csv_path`` is set.

    Malformed CSV lines are written to ``<name>_malformed_lines``.
    """
    if csv_path is None:
        return (read_as_stored if allow_missing else read_table)(
            output.spark, input_dir, name
        )
    parsed, malformed = read_csv(
        output.spark,
        csv_path,
        SCHEMAS[name],
        delimiter,
        encoding,
        multi_line,
        allow_missing,
    )
    output.save(f"{name}_malformed_lines", malformed, JSON)
    return parsed
