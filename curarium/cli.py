"""Command-line interface. Each job is exposed as a subcommand, with its parameters as options."""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable, Mapping, Sequence
from types import ModuleType
from typing import get_type_hints

from pyspark.sql import DataFrame

from curarium.plans import (
    consistency,
    copies,
    extracts,
    identifiers,
    loading,
    objects,
    quality,
    store,
    streams,
    suggestions,
    transfers,
    uploads,
    vocabulary,
)
from curarium.runtime.session import build_session
from curarium.sources.tables import DataDir
from curarium.sources.versions import ConflictError, latest_version, publish

Job = Callable[..., DataFrame]


def discover_jobs(*modules: ModuleType) -> dict[str, Job]:
    """Return the public functions defined in the given modules, keyed by name."""
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


JOBS = discover_jobs(
    loading,
    extracts,
    consistency,
    vocabulary,
    identifiers,
    uploads,
    copies,
    store,
    quality,
    objects,
    transfers,
    suggestions,
    streams,
)

_ARGPARSE_KWARGS_BY_TYPE = {
    bool: {"action": "store_true"},
    int: {"type": int},
    int | None: {"type": int},
    float: {"type": float},
    Sequence[str]: {"nargs": "*"},
    DataDir: {"nargs": "+"},
}


def _add_options(parser: argparse.ArgumentParser, job: Job) -> None:
    type_hints = get_type_hints(job)
    _, *parameters = inspect.signature(job).parameters.values()
    for parameter in parameters:
        # Scratch output is deleted when the command exits, so the CLI always requires out_dir.
        if parameter.default is inspect.Parameter.empty or parameter.name == "out_dir":
            presence_kwargs = {"required": True}
        else:
            presence_kwargs = {
                "default": parameter.default,
                "help": "default: %(default)s",
            }
        type_kwargs = _ARGPARSE_KWARGS_BY_TYPE.get(type_hints[parameter.name], {})
        parser.add_argument(
            f"--{parameter.name.replace('_', '-')}", **presence_kwargs, **type_kwargs
        )
    parser.add_argument("--result-dir", help="publish the returned table here as well")
    parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="rows of it to print (default: 20)",
    )


def build_parser(
    jobs: Mapping[str, Job] = JOBS, program: str = "curarium"
) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog=program, description="Run a data curation job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        _add_options(
            subparsers.add_parser(name, help=summary, description=description), job
        )
    return parser


def main(
    argv: Sequence[str] | None = None,
    jobs: Mapping[str, Job] = JOBS,
    program: str = "curarium",
) -> int:
    """Run one job. If the job rejects its input, print the error and return exit code 1."""
    options = vars(build_parser(jobs, program).parse_args(argv))
    job_name, result_dir, rows_to_show = (
        options.pop(key) for key in ("job", "result_dir", "show")
    )
    try:
        result_df = jobs[job_name](build_session(f"{program} {job_name}"), **options)
    except (ValueError, FileNotFoundError, ConflictError) as error:
        print(f"{program} {job_name}: {error}", file=sys.stderr)
        return 1
    if result_dir:
        result_df = publish(result_df, result_dir, job_name)
    for output_dir in filter(None, [options.get("out_dir"), result_dir]):
        if version := latest_version(result_df.sparkSession, output_dir):
            print(f"published {version.path}")
    if rows_to_show:
        result_df.show(rows_to_show)
    return 0
