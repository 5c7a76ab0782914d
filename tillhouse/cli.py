"""Command-line interface for running jobs: ``python -m tillhouse <job> <folders> [--option value]``."""

import argparse
import datetime as dt
import importlib
import inspect
import logging
import pkgutil
import typing
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from tillhouse import plans, streaming
from tillhouse.session import build_local_session, build_session
from tillhouse.sources.store import TableStore

RETAIL_JOB_PACKAGES = (plans, streaming)

_CONVERTERS = {str: str, int: int, float: float, dt.date: dt.date.fromisoformat}


def _converter(parameter: inspect.Parameter) -> Callable[[str], object] | None:
    """Return the string converter for a parameter of type ``T`` or ``T | None``, or ``None`` if unsupported."""
    return _CONVERTERS.get(
        next(iter(typing.get_args(parameter.annotation)), parameter.annotation)
    )


def _is_job(function: Callable) -> bool:
    signature = inspect.signature(function)
    first_param, *other_params = list(signature.parameters.values()) or [None]
    return (
        not function.__name__.startswith("_")
        and signature.return_annotation in (DataFrame, TableStore)
        and first_param.name == "spark"
        and all(map(_converter, other_params))
    )


def find_jobs(
    packages: Sequence[ModuleType] = RETAIL_JOB_PACKAGES,
) -> dict[str, Callable]:
    """Find all public functions that take a SparkSession and scalar arguments and return a DataFrame or TableStore."""
    jobs = {}
    for package in packages:
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            functions = inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            )
            jobs |= {
                name: job
                for name, job in functions
                if job.__module__ == module_info.name and _is_job(job)
            }
    return dict(sorted(jobs.items()))


def build_parser(
    packages: Sequence[ModuleType] = RETAIL_JOB_PACKAGES,
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillhouse", description="Run one job on Spark."
    )
    parser.add_argument(
        "--local",
        metavar="CORES",
        help="run on this machine rather than where Spark is configured to",
    )
    parser.add_argument(
        "--save",
        metavar="PATH",
        help="write the resulting rows to a new Parquet folder",
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in find_jobs(packages).items():
        description = inspect.getdoc(job)
        job_parser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        job_parser.set_defaults(job=job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            if parameter.default is parameter.empty:
                job_parser.add_argument(parameter.name, type=_converter(parameter))
            else:
                option = "--" + parameter.name.replace("_", "-")
                job_parser.add_argument(
                    option,
                    type=_converter(parameter),
                    default=parameter.default,
                    help="default: %(default)s",
                )
    return parser


def main(
    argv: Sequence[str] | None = None,
    packages: Sequence[ModuleType] = RETAIL_JOB_PACKAGES,
) -> None:
    args = vars(build_parser(packages).parse_args(argv))
    job, cores, output_path = (args.pop(name) for name in ("job", "local", "save"))
    logging.basicConfig()
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    result = job(build_local_session(cores) if cores else build_session(), **args)
    if isinstance(result, TableStore):
        print(f"Published version {result.version} of {result.root}")
    elif output_path:
        result.write.parquet(output_path)
    else:
        result.show(truncate=40)
