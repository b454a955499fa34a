"""CLI that exposes jobs as subcommands and their keyword-only parameters as options."""

import argparse
import inspect
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime
from typing import get_args

from pyspark.sql import DataFrame

from storeloss.session import build_session

Jobs = Mapping[str, Callable[..., DataFrame]]


def build_parser(program: str, jobs: Jobs) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, using the job's docstring as help text."""
    parser = argparse.ArgumentParser(program, description="Run a job on Spark.")
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job).replace("``", "")
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument(
            "data_dir", help="folder with the input tables, as NAME.parquet"
        )
        subparser.add_argument(
            "--result", help="write the result here instead of showing its top"
        )
        for param in inspect.signature(job).parameters.values():
            if param.kind is param.KEYWORD_ONLY:
                _add_option(subparser, param)
    return parser


def run_command(program: str, jobs: Jobs, argv: Sequence[str] | None = None) -> None:
    """Parse the arguments, run the selected job, and write or show its result."""
    options = vars(build_parser(program, jobs).parse_args(argv))
    name = options.pop("job")
    result_path = options.pop("result")
    result = jobs[name](build_session(f"{program} {name}"), **options)
    if result_path:
        result.write.parquet(result_path)
    else:
        result.show(50, truncate=40)


def _add_option(parser: argparse.ArgumentParser, param: inspect.Parameter) -> None:
    flag = "--" + param.name.replace("_", "-")
    param_type = (get_args(param.annotation) or [param.annotation])[0]
    if param_type is bool:
        parser.add_argument(flag, action="store_true")
    else:
        parse = datetime.fromisoformat if param_type is datetime else param_type
        parser.add_argument(
            flag, type=parse, default=param.default, help="default: %(default)s"
        )
