"""What all jobs have in common.

A job is a function of ``(spark, input_dir, ...)`` that returns a DataFrame. Those that write take an
``output_dir``; without one they write to a fresh folder inside ``spark.checkpoint.dir``.
"""

import functools
import importlib
import inspect
import pkgutil
from collections.abc import Callable
from datetime import date, datetime
from typing import Concatenate, ParamSpec

from pyspark.sql import DataFrame, SparkSession

from granary.session import JOB_SETTINGS, apply_default_settings

# The day on which jobs report unless told otherwise. No job reads the clock to compute a result.
REPORTING_DATE = date(2025, 7, 1)
REPORTING_TIME = datetime(2025, 7, 1)

_JOB_PACKAGES = ("granary.plans", "granary.streaming")
_JOBS: dict[str, Callable[..., DataFrame]] = {}

P = ParamSpec("P")


def job(
    function: Callable[Concatenate[SparkSession, P], DataFrame],
) -> Callable[Concatenate[SparkSession, P], DataFrame]:
    """Offer a function on the command line, and give its session the job settings that it leaves unset.

    The settings stay, because the job's result is usually computed after the job has returned.
    """

    @functools.wraps(function)
    def run(spark: SparkSession, *args: P.args, **kwargs: P.kwargs) -> DataFrame:
        apply_default_settings(spark, JOB_SETTINGS)
        return function(spark, *args, **kwargs)

    _JOBS[function.__name__] = run
    return run


def get_all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Every job, by name."""
    for package in map(importlib.import_module, _JOB_PACKAGES):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            importlib.import_module(module.name)
    return dict(sorted(_JOBS.items()))


def requires_only_input(function: Callable[..., DataFrame]) -> bool:
    """Whether a job can run with nothing but a session and an input folder."""
    options = list(inspect.signature(function).parameters.values())[2:]
    return all(option.default is not option.empty for option in options)
