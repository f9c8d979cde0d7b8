"""File formats configured for lossless write/read round trips."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class FileFormat:
    """A Spark file format with its write and read options."""

    name: str
    options: Mapping[str, str | bool] = field(default_factory=dict)
    read_options: Mapping[str, str | bool] = field(default_factory=dict)

    def writer(self, df: DataFrame) -> DataFrameWriter:
        """Return a writer for plain files in this format, e.g. ``CSV.writer(df).save(path)``."""
        return df.write.format(self.name).options(**self.options)

    def read(
        self,
        spark: SparkSession,
        paths: Sequence[str],
        schema: StructType,
        **options: str
    ) -> DataFrame:
        """Read files written in this format, failing on malformed records."""
        reader = spark.read.format(self.name).schema(schema)
        return reader.options(**self.options, **self.read_options, **options).load(
            list(paths)
        )


_ISO_TIMESTAMP_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

PARQUET = FileFormat("parquet")

# UTF-8 with a header; quotes are escaped by doubling. Null is written as an empty field and an empty string as "".
CSV = FileFormat(
    "csv",
    {
        "header": True,
        "escape": '"',
        "charToEscapeQuoteEscaping": '"',
        "lineSep": "\n",
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
        **_ISO_TIMESTAMP_OPTIONS,
    },
    # Spark only distinguishes empty strings from nulls with a custom null marker, so use a Unicode noncharacter.
    {"multiLine": True, "mode": "FAILFAST", "nullValue": chr(0xFFFE)},
)

# One record per line, with explicit nulls.
JSON = FileFormat(
    "json", {"ignoreNullFields": False, **_ISO_TIMESTAMP_OPTIONS}, {"mode": "FAILFAST"}
)

FORMATS = {file_format.name: file_format for file_format in (PARQUET, CSV, JSON)}
