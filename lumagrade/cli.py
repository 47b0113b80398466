"""Command-line interface that exposes each job as a subcommand and its scalar parameters as arguments."""

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame

from lumagrade.plans import (
    augmentation,
    colour,
    cross_validation,
    datasets,
    end_to_end,
    evaluation,
    feature_heads,
    features,
    fitting,
    history,
    ingestion,
    inventory,
    layout,
    preparation,
    sampling,
    scoring,
    selection,
    token_models,
    training,
)
from lumagrade.runtime import session_builder
from lumagrade.sources.outputs import publish
from lumagrade.streaming import watch

_MODULES = (
    inventory,
    ingestion,
    layout,
    datasets,
    sampling,
    preparation,
    colour,
    augmentation,
    features,
    training,
    fitting,
    feature_heads,
    selection,
    token_models,
    cross_validation,
    scoring,
    end_to_end,
    evaluation,
    history,
    watch,
)
_PLAIN_TYPES = (str, int, float, bool)

Jobs = Mapping[str, Callable[..., DataFrame]]


def discover_jobs() -> Jobs:
    """Return the jobs exported by the job modules, keyed by name."""
    return {
        name: getattr(module, name) for module in _MODULES for name in module.__all__
    }


def build_parser(offered: Jobs | None = None) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, using the job's docstring as help text."""
    parser = argparse.ArgumentParser(
        prog="lumagrade", description="Run a job and show the first rows of its report."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in (offered or discover_jobs()).items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(run=job)
        for parameter in inspect.signature(job).parameters.values():
            _add_argument(subparser, parameter)
        subparser.add_argument(
            "--report",
            help="also publish the whole report as a Parquet table at this path",
        )
        subparser.add_argument(
            "--memory",
            default="4g",
            help="Spark's heap outside spark-submit; default: %(default)s",
        )
    return parser


def _add_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    """Add a job parameter as a CLI argument, positional if it has no default. Skip unsupported types."""
    is_optional = type(None) in typing.get_args(parameter.annotation)
    arg_type = (
        typing.get_args(parameter.annotation)[0]
        if is_optional
        else parameter.annotation
    )
    if arg_type not in _PLAIN_TYPES:
        return
    if parameter.default is parameter.empty:
        parser.add_argument(parameter.name, type=arg_type)
        return
    kwargs = (
        {"action": argparse.BooleanOptionalAction}
        if arg_type is bool
        else {"type": arg_type}
    )
    flag = f"--{parameter.name.replace('_', '-')}"
    parser.add_argument(
        flag, default=parameter.default, help="default: %(default)s", **kwargs
    )


def main(argv: Sequence[str] | None = None, offered: Jobs | None = None) -> None:
    """Parse the arguments and run the selected job from ``offered``, which defaults to this package's jobs."""
    options = vars(build_parser(offered).parse_args(argv))
    job = options.pop("run")
    report_path = options.pop("report")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("lumagrade").setLevel(logging.INFO)
    spark = (
        session_builder()
        .config("spark.driver.memory", options.pop("memory"))
        .getOrCreate()
    )
    report = job(spark, **options)
    if report_path:
        report = publish(report, report_path)
    report.show(truncate=80)
