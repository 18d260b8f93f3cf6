"""List, describe and run the jobs from the command line."""

import argparse
import importlib
import inspect
import pkgutil
from collections.abc import Callable, Sequence
from datetime import datetime
from fractions import Fraction
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from barolake import plans
from barolake.session import start_session
from barolake.settings import Settings, read_settings

JobFunction = Callable[..., DataFrame]


class _UsageError(Exception):
    """Raised when the arguments or settings are invalid for the command."""


def _true_or_false(text: str) -> bool:
    if text not in ("true", "false"):
        raise ValueError(f"expected true or false, not {text!r}")
    return text == "true"


# Parsers for the job parameter types that ``--set`` supports.
_PARSERS_BY_TYPE = {
    bool: _true_or_false,
    int: int,
    float: float,
    str: str,
    Fraction: Fraction,
    datetime: datetime.fromisoformat,
}


def discover_jobs() -> dict[str, JobFunction]:
    """Find public functions in ``barolake.plans`` that take ``spark`` and ``tables_dir`` first."""
    jobs = {}
    for module_info in pkgutil.walk_packages(plans.__path__, f"{plans.__name__}."):
        members = inspect.getmembers(
            importlib.import_module(module_info.name), inspect.isfunction
        )
        for name, function in members:
            is_public = function.__module__ == module_info.name and not name.startswith(
                "_"
            )
            leading_params = list(inspect.signature(function).parameters)[:2]
            if is_public and leading_params == ["spark", "tables_dir"]:
                jobs[name] = function
    return jobs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the ``barolake`` CLI."""
    jobs = discover_jobs()
    parser = _build_parser(jobs)
    args = parser.parse_args(argv)
    try:
        match args.command:
            case "list":
                _list_jobs(jobs)
            case "describe":
                _describe_job(jobs[args.job])
            case "run":
                _run_job(jobs[args.job], args)
    except _UsageError as exc:
        parser.error(str(exc))


def _list_jobs(jobs: dict[str, JobFunction]) -> None:
    for name, job in jobs.items():
        print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")


def _describe_job(job: JobFunction) -> None:
    print(inspect.getdoc(job))
    for name, parameter in _get_configurable_params(job).items():
        print(f"  --set {name}={_format_value(parameter.default)}")


def _run_job(job: JobFunction, args: argparse.Namespace) -> None:
    settings = args.settings
    job_params = inspect.signature(job).parameters
    job_kwargs = dict(_parse_assignment(job, text) for text in args.set)
    if "service" in job_params and settings.service is None:
        raise _UsageError(
            f"{job.__name__} needs a settings file with a [service] section"
        )

    spark = start_session(job.__name__)
    dependencies = {
        "work": settings.workspace(spark),
        "service": settings.service,
        "source": settings.source,
        "schedule": settings.schedule,
    }
    job_kwargs |= {
        name: value for name, value in dependencies.items() if name in job_params
    }
    result_df = job(spark, args.tables, **job_kwargs)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show()


def _get_configurable_params(job: JobFunction) -> dict[str, inspect.Parameter]:
    return {
        name: parameter
        for name, parameter in inspect.signature(job).parameters.items()
        if parameter.annotation in _PARSERS_BY_TYPE
        and parameter.default is not parameter.empty
    }


def _format_value(value: object) -> str:
    if isinstance(value, bool):
        return str(value).lower()
    return value.isoformat() if isinstance(value, datetime) else str(value)


def _parse_assignment(job: JobFunction, assignment: str) -> tuple[str, object]:
    name, _, raw_value = assignment.partition("=")
    if name not in _get_configurable_params(job):
        raise _UsageError(f"{job.__name__} has no parameter {name!r}")
    try:
        return name, _PARSERS_BY_TYPE[_get_configurable_params(job)[name].annotation](
            raw_value
        )
    except ValueError as exc:
        raise _UsageError(f"{name}: {exc}") from exc


def _settings_file(path: str) -> Settings:
    try:
        return read_settings(Path(path))
    except (OSError, ValueError) as exc:
        raise argparse.ArgumentTypeError(exc) from exc


def _build_parser(jobs: dict[str, JobFunction]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="barolake", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="name every job and say what it does")
    describe = commands.add_parser(
        "describe", help="explain one job and show its parameters"
    )
    run = commands.add_parser("run", help="run one job")
    for command in (describe, run):
        command.add_argument(
            "job", choices=jobs, metavar="job", help="a name from the list"
        )
    run.add_argument(
        "--settings", type=_settings_file, default=Settings(), help="an INI file"
    )
    run.add_argument("--tables", required=True, help="the folder of the input tables")
    run.add_argument(
        "--set", action="append", default=[], metavar="NAME=VALUE", help="a parameter"
    )
    run.add_argument(
        "--output", help="a new folder for the result, instead of its first rows"
    )
    return parser
