"""Command-line interface: ``python -m granary JOB INPUT_DIR [options]``. Options are derived from job parameters."""

import argparse
import inspect
import json
import types
import typing
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime
from functools import partial
from typing import Any

from pyspark.sql import DataFrame

from granary.jobs import get_all_jobs
from granary.session import get_session
from granary.sinks.formats import FORMATS
from granary.sinks.table import StoredTable

_TYPE_PARSERS = {
    str: str,
    int: int,
    float: float,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
}


def _get_argument_options(annotation: Any) -> dict[str, Any] | None:
    """Return the argparse options for a type annotation, or None if the CLI does not support the type."""
    origin = typing.get_origin(annotation)
    type_args = typing.get_args(annotation)
    if origin in (types.UnionType, typing.Union):
        return next(filter(None, map(_get_argument_options, type_args)), None)
    if origin is Sequence:
        element_options = _get_argument_options(type_args[0])
        return element_options and {**element_options, "nargs": "*"}
    if origin is Mapping and type_args[1] in (str, Any):
        return {"type": json.loads, "metavar": "JSON"}
    if annotation is bool:
        return {"action": argparse.BooleanOptionalAction}
    return {"type": _TYPE_PARSERS[annotation]} if annotation in _TYPE_PARSERS else None


def _run_job(
    function: Callable[..., DataFrame],
    show: int,
    save: str | None,
    save_format: str,
    **options: Any,
) -> None:
    result_df = function(get_session(), **options)
    if save:
        FORMATS[save_format].writer(result_df).save(save)
    elif show:
        result_df.show(show, truncate=40)


def _print_folders(table_dir: str, obsolete: bool) -> None:
    table = StoredTable(get_session(), table_dir)
    if not table.exists():
        raise SystemExit(f"No table has been written to {table_dir}")
    for folder in table.obsolete_folders() if obsolete else table.folders():
        print(folder)


def _add_job_arguments(
    parser: argparse.ArgumentParser, function: Callable[..., DataFrame]
) -> None:
    for name, parameter in list(inspect.signature(function).parameters.items())[1:]:
        arg_options = _get_argument_options(parameter.annotation)
        if parameter.default is parameter.empty:
            parser.add_argument(name, **arg_options)
        elif arg_options:
            flag = "--" + name.replace("_", "-")
            parser.add_argument(
                flag,
                default=parameter.default,
                help="default: %(default)s",
                **arg_options,
            )
    output_group = parser.add_argument_group("the job's result")
    output_group.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="rows to print; default: 20",
    )
    output_group.add_argument(
        "--save", metavar="PATH", help="write the result to a new folder instead"
    )
    output_group.add_argument("--save-format", choices=FORMATS, default="parquet")
    parser.set_defaults(command=partial(_run_job, function))


def build_parser(
    jobs: Mapping[str, Callable[..., DataFrame]] | None = None,
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, defaulting to all registered jobs."""
    parser = argparse.ArgumentParser(
        prog="granary", description="Run a data preparation or warehouse job."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, function in (jobs or get_all_jobs()).items():
        description = inspect.getdoc(function)
        job_parser = subparsers.add_parser(
            name,
            help=description.partition("\n")[0].replace("%", "%%"),
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        _add_job_arguments(job_parser, function)
    folders_parser = subparsers.add_parser(
        "folders", help="Print the folders that hold a stored table's present rows."
    )
    folders_parser.add_argument("table_dir")
    folders_parser.add_argument(
        "--obsolete",
        action="store_true",
        help="print those that it no longer uses instead",
    )
    folders_parser.set_defaults(command=_print_folders)
    return parser


def main(
    argv: Sequence[str] | None = None,
    jobs: Mapping[str, Callable[..., DataFrame]] | None = None,
) -> None:
    """Run one job, then print or save its result."""
    options = vars(build_parser(jobs).parse_args(argv))
    options.pop("command")(**options)
