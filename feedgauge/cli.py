"""Run a job from a shell or a scheduler: `python -m feedgauge <job> --source <location> ...`."""

import argparse
import inspect
import logging
import time
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime
from typing import Any, get_args, get_origin

from pyspark.sql import DataFrame

from feedgauge import plans, streaming
from feedgauge.session import build_session

Jobs = Mapping[str, Callable[..., DataFrame]]

JOBS: Jobs = {
    name: getattr(package, name)
    for package in (plans, streaming)
    for name in package.__all__
}
ARGUMENT_PARSERS = {date: date.fromisoformat, datetime: datetime.fromisoformat}

logger = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None, jobs: Jobs = JOBS) -> None:
    """Run one job. On failure the process exits with an error so a scheduler can retry it."""
    args = build_parser(jobs).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(
        logging.WARNING if args.quiet else logging.INFO
    )
    job = jobs[args.job]
    job_kwargs = {
        parameter.name: getattr(args, parameter.name)
        for parameter in _get_job_parameters(job)
    }
    spark = build_session(f"feedgauge {args.job}", settings=dict(args.conf))

    start_time = time.monotonic()
    logger.info(
        "starting %s with %s", args.job, {k: str(v) for k, v in job_kwargs.items()}
    )
    result_df = job(spark, **job_kwargs)
    if args.order_by:
        result_df = result_df.orderBy(*args.order_by)
    if args.save:
        result_df.write.save(args.save, args.format, header=True)
    elif args.show:
        result_df.show(args.show, truncate=False)
    logger.info("finished %s in %.1f seconds", args.job, time.monotonic() - start_time)


def build_parser(jobs: Jobs = JOBS) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and one option per job parameter."""
    parser = argparse.ArgumentParser("feedgauge", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in jobs.items():
        docstring = inspect.getdoc(job)
        summary = docstring.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=docstring)
        for parameter in _get_job_parameters(job):
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                **_build_option_kwargs(parameter),
            )
        _add_shared_options(subparser)
    return parser


def setting(text: str) -> tuple[str, str]:
    """Parse a Spark setting given as key=value."""
    key, value = text.split("=", 1)
    return key, value


def _add_shared_options(parser: argparse.ArgumentParser) -> None:
    add = parser.add_argument_group("options of every job").add_argument
    add(
        "--conf",
        type=setting,
        action="append",
        default=[],
        help="a Spark setting, as key=value",
    )
    add("--order-by", nargs="+", help="sort the result by these columns")
    add("--save", help="write the result to this new folder")
    add(
        "--format",
        choices=("parquet", "csv"),
        default="parquet",
        help="the format to save in",
    )
    add(
        "--show",
        type=int,
        default=20,
        help="print this many rows if the result isn't saved",
    )
    add("--quiet", action="store_true", help="log only warnings")


def _get_job_parameters(job: Callable[..., DataFrame]) -> list[inspect.Parameter]:
    """Return a job's parameters, excluding the leading SparkSession."""
    return list(inspect.signature(job).parameters.values())[1:]


def _build_option_kwargs(parameter: inspect.Parameter) -> dict[str, Any]:
    value_type = next(iter(get_args(parameter.annotation)), parameter.annotation)
    if value_type is bool:
        return {"action": argparse.BooleanOptionalAction, "default": parameter.default}
    kwargs = {"type": ARGUMENT_PARSERS.get(value_type, value_type)}
    if get_origin(parameter.annotation) is Sequence:
        kwargs["nargs"] = "+"
    # A scheduled run must never fall back to a hard-coded default date.
    if parameter.default is parameter.empty or isinstance(parameter.default, date):
        return {**kwargs, "required": True}
    return {**kwargs, "default": parameter.default, "help": "default: %(default)s"}
