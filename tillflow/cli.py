"""Run a job from the command line. Options are derived from the job function's parameters."""

from __future__ import annotations

import argparse
import inspect
import typing
from collections.abc import Mapping, Sequence
from datetime import date, datetime

from tillflow.jobs import FILE_JOBS, Job, table_jobs
from tillflow.session import build_session

_VALUE_PARSERS = {
    str: str,
    int: int,
    float: float,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
}


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    """Run the job named in ``argv``, then save its result or print its first rows."""
    options = vars(_build_parser(jobs or FILE_JOBS | table_jobs()).parse_args(argv))
    job = options.pop("job")
    save_path = options.pop("save")
    rows_to_show = options.pop("show")
    result = job(build_session(), **options)
    if result is None:
        return
    if save_path:
        result.write.parquet(save_path)
    else:
        result.show(rows_to_show, truncate=40)


def _build_parser(jobs: Mapping[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillflow", description=__doc__)
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        _add_parameters(subparser, job)
        subparser.add_argument(
            "--save",
            metavar="FOLDER",
            help="write the result to this new Parquet folder",
        )
        subparser.add_argument(
            "--show",
            metavar="ROWS",
            type=int,
            default=20,
            help="else print this many rows",
        )
    return parser


def _add_parameters(parser: argparse.ArgumentParser, job: Job) -> None:
    """Add an option for each job parameter of a supported type; other parameters keep their defaults."""
    for name, parameter in inspect.signature(job, eval_str=True).parameters.items():
        option = "--" + name.replace("_", "-")
        value_type, *_ = typing.get_args(parameter.annotation) or [parameter.annotation]
        if value_type is bool:
            parser.add_argument(
                option, action=argparse.BooleanOptionalAction, default=parameter.default
            )
        elif value_type in _VALUE_PARSERS and parameter.default is parameter.empty:
            parser.add_argument(option, type=_VALUE_PARSERS[value_type], required=True)
        elif value_type in _VALUE_PARSERS:
            help_text = None if parameter.default is None else "default: %(default)s"
            parser.add_argument(
                option,
                type=_VALUE_PARSERS[value_type],
                default=parameter.default,
                help=help_text,
            )
