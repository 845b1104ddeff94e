"""Run any job from the command line: ``python -m scoreframe JOB --data DIR --out DIR``."""

from __future__ import annotations

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Callable, Mapping, Sequence
from importlib import import_module
from types import ModuleType
from typing import get_args, get_origin

from scoreframe import plans, streaming
from scoreframe.session import get_session
from scoreframe.sources.outputs import OutputFolder

# Options that default to the output table of the same name, if an earlier job wrote one.
_CHAINED_INPUTS = ("roster", "careers")


def discover_jobs() -> dict[str, Callable]:
    """Return the jobs in the ``plans`` and ``streaming`` packages, keyed by name."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            jobs |= get_module_jobs(import_module(module_info.name))
    return jobs


def get_module_jobs(module: ModuleType) -> dict[str, Callable]:
    """Return the module's own public functions that require exactly ``spark`` and ``data_dir``."""
    jobs = {}
    for name, function in inspect.getmembers(module, inspect.isfunction):
        if function.__module__ == module.__name__ and not name.startswith("_"):
            required = [
                p.name
                for p in _get_parameters(function).values()
                if p.default is p.empty
            ]
            if required == ["spark", "data_dir"]:
                jobs[name] = function
    return jobs


def build_parser(
    offered: Mapping[str, Callable] | None = None,
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and one option per keyword-only parameter."""
    parser = argparse.ArgumentParser(prog="scoreframe", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in sorted((offered or discover_jobs()).items()):
        description = inspect.getdoc(job).replace("``", "")
        command = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        command.add_argument("--data", required=True, help="folder of the input tables")
        command.add_argument(
            "--out", required=True, help="folder for the tables that are written"
        )
        command.add_argument(
            "--show", type=int, default=20, help="rows of the result to print"
        )
        for parameter in _get_parameters(job).values():
            if parameter.kind is parameter.KEYWORD_ONLY:
                command.add_argument(
                    "--" + parameter.name.replace("_", "-"),
                    type=next(
                        iter(get_args(parameter.annotation)), parameter.annotation
                    ),
                    nargs="*" if get_origin(parameter.annotation) is Sequence else None,
                    default=parameter.default,
                    help="default: %(default)s",
                )
    return parser


def main(
    argv: Sequence[str] | None = None, offered: Mapping[str, Callable] | None = None
) -> None:
    """Run a job, write its result to ``results/JOB`` in the output folder and print a preview."""
    options = vars(build_parser(offered).parse_args(argv))
    name, data_dir, out_dir, preview_rows = map(
        options.pop, ("job", "data", "out", "show")
    )
    job = (offered or discover_jobs())[name]
    if "out_dir" in _get_parameters(job):
        options["out_dir"] = out_dir

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("scoreframe").setLevel(logging.INFO)
    spark = get_session()
    output = OutputFolder(spark, out_dir)
    for table in _CHAINED_INPUTS:
        if table in options and options[table] is None and output.table(table).newest():
            options[table] = output.table(table).location
    result_df = output.table(f"results/{name}").publish(job(spark, data_dir, **options))
    if preview_rows:
        result_df.show(preview_rows)


def _get_parameters(function: Callable) -> dict[str, inspect.Parameter]:
    return dict(inspect.signature(function, eval_str=True).parameters)
