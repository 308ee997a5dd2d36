"""Run one job from the command line: ``watchloom JOB --data-dir DIR [--out-dir DIR] [--settings FILE]``."""

import argparse
import importlib
import inspect
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from watchloom import plans
from watchloom.session import build_session
from watchloom.settings import Settings

Job = Callable[..., DataFrame]

# CLI value parsers by job parameter type. Parameters of other types can only be set from Python.
_PARSERS = {
    str: str,
    str | None: str,
    int: int,
    int | None: int,
    float: float,
    Settings: Settings.load,
}


def discover_jobs() -> dict[str, Job]:
    """Return the public functions in ``plans.*.jobs`` that take a ``spark`` parameter, keyed by name."""
    jobs = {}
    for subpackage in pkgutil.iter_modules(plans.__path__):
        module = importlib.import_module(f"{plans.__name__}.{subpackage.name}.jobs")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            is_public = function.__module__ == module.__name__ and not name.startswith(
                "_"
            )
            if is_public and "spark" in inspect.signature(function).parameters:
                jobs[name] = function
    return jobs


def _add_options(parser: argparse.ArgumentParser, job: Job) -> None:
    parser.add_argument(
        "--master",
        help="Spark master; by default the one given to spark-submit, else local",
    )
    parser.add_argument(
        "--result-dir",
        help="write the result to this new Parquet folder instead of showing it",
    )
    for parameter in inspect.signature(job).parameters.values():
        option = f"--{parameter.name.replace('_', '-')}"
        required = parameter.default is parameter.empty
        if parameter.annotation is bool:
            parser.add_argument(option, action="store_true")
        elif converter := _PARSERS.get(parameter.annotation):
            help_text = (
                f"default: {parameter.default}" if converter in (int, float) else None
            )
            parser.add_argument(
                option,
                type=converter,
                required=required,
                default=argparse.SUPPRESS,
                help=help_text,
            )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="watchloom", description="Run one telemetry job on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in discover_jobs().items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        _add_options(subparser, job)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    job, master, result_dir = (
        options.pop(name) for name in ("job", "master", "result_dir")
    )
    result_df = job(build_session(master), **options)
    if result_dir:
        result_df.write.parquet(result_dir)
    else:
        result_df.show(truncate=60)
