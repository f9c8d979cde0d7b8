"""Merge multiple sources while tolerating individual source failures."""

import logging
from collections.abc import Callable, Mapping
from functools import partial
from typing import TypeVar

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from granary.session import run_concurrently

logger = logging.getLogger(__name__)

Result = TypeVar("Result")
Sources = Mapping[str, Callable[[], DataFrame]]

SOURCE_ERRORS = (PySparkException, Py4JJavaError, OSError, ValueError)


def _open_available_sources(
    spark: SparkSession, sources: Sources
) -> dict[str, DataFrame]:
    def try_open(name: str) -> DataFrame | None:
        try:
            return sources[name]()
        except SOURCE_ERRORS as error:
            logger.warning(
                "The source %s adds nothing because it failed: %s", name, error
            )
            return None

    results = run_concurrently(spark, *(partial(try_open, name) for name in sources))
    return {
        name: df for name, df in zip(sources, results, strict=True) if df is not None
    }


def _force_full_scan(rows: DataFrame) -> DataFrame:
    rows.write.format("noop").mode("append").save()
    return rows


def merge_available_sources(
    spark: SparkSession,
    sources: Sources,
    merge: Callable[[dict[str, DataFrame]], Result],
) -> Result:
    """Run ``merge``, skipping sources that fail. ``merge`` must be idempotent and trigger a read of its sources.

    Spark reads lazily, so corrupt data only surfaces when the merge fails. Only then is each source scanned
    separately to find the failing ones. If every source is readable, the original error is re-raised.
    """
    opened_sources = _open_available_sources(spark, sources)
    try:
        return merge(opened_sources)
    except SOURCE_ERRORS:
        readable_sources = _open_available_sources(
            spark,
            {
                name: partial(_force_full_scan, df)
                for name, df in opened_sources.items()
            },
        )
        if len(readable_sources) == len(opened_sources):
            raise
    return merge(readable_sources)
