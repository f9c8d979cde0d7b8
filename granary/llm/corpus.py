"""Helpers for reading, sampling and checkpointing corpus tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    approx_count_distinct,
    coalesce,
    col,
    crc32,
    lit,
    make_valid_utf8,
    xxhash64,
)

from granary.session import (
    JOB_SETTINGS,
    checkpoint_table,
    default_settings,
    apply_default_settings,
    repartition_for_parallelism,
)
from granary.sources.tables import read_as_stored

# Cap Arrow batch size: Spark's default of 10,000 texts per batch would be copied several times in off-heap memory.
CORPUS_SETTINGS = {**JOB_SETTINGS, "spark.sql.execution.arrow.maxBytesPerBatch": "4MB"}

# Extra candidates on top of 2x oversampling, so that random variation does not leave small samples short of keys.
_SAMPLE_KEY_MARGIN = 100


def read_corpus_table(
    spark: SparkSession, input_dir: str, table_name: str
) -> DataFrame:
    """Read a table from the corpus directory, applying any corpus settings not already set on the session."""
    apply_default_settings(spark, CORPUS_SETTINGS)
    return read_as_stored(spark, input_dir, table_name)


def read_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the ``documents`` table with enough partitions to use every core."""
    return repartition_for_parallelism(read_corpus_table(spark, input_dir, "documents"))


def sanitized_text(column_name: str = "text") -> Column:
    """Return the text column with invalid UTF-8 replaced and nulls converted to empty strings."""
    return coalesce(make_valid_utf8(column_name), lit(""))


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, is ``fold``. Null ids match every fold."""
    return coalesce(crc32(col("doc_id").cast("string")) % num_folds == fold, lit(True))


def sample_keys(
    df: DataFrame, sample_size: int, seed: int, key_column: str = "doc_id"
) -> DataFrame:
    """Sample up to ``sample_size`` distinct non-null keys by taking those with the smallest hashes.

    An approximate distinct count sets a hash threshold for prefiltering, so only about twice the sample size is
    shuffled, regardless of the number of rows and tasks.
    """
    keys_df = df.select(key_column).dropna()
    key_hash = xxhash64(key_column, lit(seed))
    fraction = (2 * sample_size + _SAMPLE_KEY_MARGIN) / max(
        keys_df.agg(approx_count_distinct(key_hash)).first()[0], 1
    )
    return (
        keys_df.filter(key_hash / 2.0**64 + 0.5 <= fraction)
        .distinct()
        .orderBy(key_hash)
        .limit(sample_size)
    )


def store(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to shared storage and let Spark clean up its upstream shuffle files immediately."""
    with default_settings(
        df.sparkSession,
        {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
    ):
        return checkpoint_table(df)
