"""Run a single job. The exit code tells the scheduler whether to retry.

0  success
1  unexpected failure; a retry may help
2  invalid command-line arguments
3  the data was rejected, or some days failed their checks; not retryable
4  the input is not ready yet; retry later
"""

import argparse
import dataclasses
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime
from types import UnionType
from typing import Any, get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from millrace.commands import COMMANDS, OPTION_HELP
from millrace.errors import InputNotReadyError, LoadError
from millrace.plans.runs import LoadReport
from millrace.queries.catalog import all_queries
from millrace.session import build_session
from millrace.sources.parquet import write_parquet

logger = logging.getLogger(__name__)

DONE, FAILED, REFUSED, NOT_READY = 0, 1, 3, 4

_VALUE_PARSERS = {
    str: str,
    int: int,
    float: float,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run the command in its own SparkSession and return the exit code."""
    args = parse(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("millrace").setLevel(logging.INFO)
    with build_session(f"millrace {args.job.__name__}", args.conf) as spark:
        return run(spark, args)


def parse(argv: Sequence[str] | None) -> argparse.Namespace:
    """Parse command-line arguments. Each job's options are derived from its function signature."""
    parser = argparse.ArgumentParser(
        "millrace", description=__doc__, formatter_class=argparse.RawTextHelpFormatter
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        _add_job_parser(
            subparsers.add_parser, command.__name__.replace("_", "-"), command
        )
    query_parser = subparsers.add_parser(
        "query", help="Run a ready-made job or report on a data folder."
    )
    query_subparsers = query_parser.add_subparsers(required=True, metavar="NAME")
    for name, job in all_queries().items():
        _add_job_parser(query_subparsers.add_parser, name, job)
    return parser.parse_args(argv)


def run(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run a parsed command and return the exit code."""
    job = args.job
    try:
        return _output_result(job(spark, **_build_kwargs(job, args)), args)
    except LoadError as error:
        logger.error("%s: %s", job.__name__, error)
        return NOT_READY if isinstance(error, InputNotReadyError) else REFUSED
    except Exception:
        logger.exception("%s failed", job.__name__)
        return FAILED


def _output_result(
    result: DataFrame | LoadReport | None, args: argparse.Namespace
) -> int:
    """Write or show a job's DataFrame, or print its load report as JSON, and return the exit code."""
    match result:
        case DataFrame() if args.output:
            write_parquet(result, args.output)
        case DataFrame():
            result.show(truncate=40)
        case LoadReport(published, held_back):
            failures_by_day = {
                str(day): failures for day, failures in held_back.items()
            }
            print(
                json.dumps(
                    {
                        "published": list(map(str, published)),
                        "held_back": failures_by_day,
                    }
                )
            )
            return REFUSED if held_back else DONE
    return DONE


def _add_job_parser(
    add_parser: Callable[..., argparse.ArgumentParser], name: str, job: Callable
) -> None:
    parser = add_parser(name, help=job.__doc__.splitlines()[0], description=job.__doc__)
    parser.set_defaults(job=job)
    _add_options(parser, job)
    if inspect.signature(job).return_annotation is DataFrame:
        parser.add_argument(
            "--output",
            help="a new folder for all rows, as Parquet; without it the first are shown",
        )
    parser.add_argument(
        "--conf",
        help="Spark settings, which override the defaults",
        **_argparse_kwargs_for_type(Mapping[str, str]),
    )


def _get_cli_parameters(target: Callable) -> list[inspect.Parameter]:
    return [
        param
        for param in inspect.signature(target).parameters.values()
        if param.annotation is not SparkSession
    ]


def _add_options(parser: argparse.ArgumentParser, target: Callable) -> None:
    """Add a CLI option for each parameter of ``target``, expanding dataclasses into one option per field."""
    for param in _get_cli_parameters(target):
        if dataclasses.is_dataclass(param.annotation):
            _add_options(parser, param.annotation)
            continue
        required = param.default is param.empty
        default = None if required else param.default
        parser.add_argument(
            "--" + param.name.replace("_", "-"),
            required=required,
            default=default,
            help=OPTION_HELP.get(param.name, "")
            + (" (default: %(default)s)" if default else ""),
            **_argparse_kwargs_for_type(param.annotation),
        )


def _argparse_kwargs_for_type(annotation: Any) -> dict[str, Any]:
    """Return the ``add_argument`` keyword arguments for a type annotation."""
    origin = get_origin(annotation)
    if origin is UnionType:
        return _argparse_kwargs_for_type(get_args(annotation)[0])
    if origin is Mapping:
        return {"action": _CollectPairs, "nargs": "+", "metavar": "NAME=VALUE"}
    if origin is Sequence:
        return {**_argparse_kwargs_for_type(get_args(annotation)[0]), "nargs": "+"}
    return (
        {"action": "store_true"}
        if annotation is bool
        else {"type": _VALUE_PARSERS[annotation]}
    )


class _CollectPairs(argparse.Action):
    """Argparse action that collects ``NAME=VALUE`` arguments into a dictionary."""

    def __call__(self, parser, namespace, values, option_string=None):
        if not all("=" in value for value in values):
            raise argparse.ArgumentError(self, "expected NAME=VALUE")
        existing = getattr(namespace, self.dest) or {}
        setattr(
            namespace,
            self.dest,
            existing | dict(value.split("=", 1) for value in values),
        )


def _build_kwargs(target: Callable, args: argparse.Namespace) -> dict[str, Any]:
    kwargs = {}
    for param in _get_cli_parameters(target):
        annotation = param.annotation
        is_dataclass = dataclasses.is_dataclass(annotation)
        kwargs[param.name] = (
            annotation(**_build_kwargs(annotation, args))
            if is_dataclass
            else getattr(args, param.name)
        )
    return kwargs
