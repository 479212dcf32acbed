"""Run one job from the command line."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime

from tallyhouse.jobs import JOBS
from tallyhouse.session import build_session
from tallyhouse.sources.outputs import Outputs

# Parsers for optional job parameters, keyed by the type of the default value.
_ARG_PARSERS = {
    int: int,
    float: float,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    type(None): str,
}


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] = JOBS
) -> None:
    """Run the job named in `argv`, then write its result or show the first rows."""
    options = vars(_build_parser(jobs).parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)
    spark = build_session(options.pop("master"), dict(options.pop("conf")))

    name = options.pop("job")
    output_dir = options.pop("output_dir")
    job_writes_output = "output_dir" in inspect.signature(jobs[name]).parameters
    if job_writes_output:
        options["output_dir"] = output_dir
    result = jobs[name](spark, options.pop("data_dir"), **options)
    if output_dir is None:
        result.show(truncate=False)
    elif not job_writes_output:
        Outputs(spark, output_dir).replace_table(name, result)


def _build_parser(jobs: Mapping[str, Callable]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallyhouse", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        _add_arguments(
            subparsers.add_parser(name, help=summary, description=description), job
        )
    return parser


def _add_arguments(parser: argparse.ArgumentParser, job: Callable) -> None:
    parser.add_argument("data_dir", help="the folder of input tables or raw files")
    parser.add_argument(
        "--output-dir", help="where to store results; without it, rows are shown"
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names one"
    )
    parser.add_argument(
        "--conf", type=_parse_setting, action="append", default=[], metavar="KEY=VALUE"
    )
    for name, parameter in inspect.signature(job).parameters.items():
        if name != "output_dir" and (
            arg_type := _ARG_PARSERS.get(type(parameter.default))
        ):
            flag = f"--{name.replace('_', '-')}"
            parser.add_argument(
                flag, type=arg_type, default=parameter.default, help="(%(default)s)"
            )


def _parse_setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not KEY=VALUE")
    return key, value
