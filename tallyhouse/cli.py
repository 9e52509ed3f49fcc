"""Command-line interface: `python -m tallyhouse <job> [options]`.

Each job's options are generated from its function signature, so the two stay in sync.
"""

import argparse
import inspect
import logging
import re
import signal
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager, nullcontext
from datetime import date, datetime, timedelta
from threading import Event
from types import UnionType
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.jobs import JOBS_BY_DOMAIN, JOBS
from tallyhouse.reporting import LOGGER, report
from tallyhouse.session import build_session
from tallyhouse.streaming.runner import Pace

_DURATION_UNITS = {"s": "seconds", "m": "minutes", "h": "hours", "d": "days"}


def duration(text: str) -> timedelta:
    """Parse a duration such as 30s, 10m, 2h or 1d."""
    match = re.fullmatch(r"(\d+)([smhd])", text)
    if not match:
        raise ValueError(text)
    return timedelta(**{_DURATION_UNITS[match[2]]: int(match[1])})


def setting(text: str) -> tuple[str, str]:
    """Parse a Spark config entry in NAME=VALUE format."""
    name, value = text.split("=", 1)
    return name, value


# Maps a job parameter's type annotation to its `add_argument` keyword arguments.
_ARGPARSE_KWARGS_BY_TYPE = {
    str: {"metavar": "TEXT"},
    int: {"type": int, "metavar": "N"},
    float: {"type": float, "metavar": "X"},
    bool: {"action": argparse.BooleanOptionalAction},
    date: {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    datetime: {"type": datetime.fromisoformat, "metavar": "YYYY-MM-DDTHH:MM"},
    timedelta: {"type": duration, "metavar": "DURATION"},
    Sequence[str]: {"nargs": "+", "metavar": "NAME"},
}


def _get_job_parameters(job: Callable) -> list[inspect.Parameter]:
    return list(inspect.signature(job).parameters.values())[1:]


def _add_job_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    for parameter in _get_job_parameters(job):
        annotation = parameter.annotation
        if annotation is Pace:
            parser.add_argument(
                "--batch-size",
                type=int,
                metavar="N",
                help="files or messages per batch",
            )
            parser.add_argument(
                "--every",
                type=duration,
                metavar="DURATION",
                help="keep running, e.g. every 30s",
            )
            continue
        required = parameter.default is parameter.empty
        default = None if required else parameter.default
        parser.add_argument(
            f"--{parameter.name.replace('_', '-')}",
            required=required,
            default=default,
            help=None if default is None else f"default: {default}",
            **_ARGPARSE_KWARGS_BY_TYPE[
                (
                    get_args(annotation)[0]
                    if isinstance(annotation, UnionType)
                    else annotation
                )
            ],
        )


def _format_job_list() -> str:
    lines = []
    for domain, jobs in JOBS_BY_DOMAIN.items():
        lines.append(f"\n{domain}:")
        lines += [
            f"  {job.__name__:32}{inspect.getdoc(job).splitlines()[0]}" for job in jobs
        ]
    return "\n".join(lines)


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser_kwargs = {"formatter_class": argparse.RawDescriptionHelpFormatter}
    parser = argparse.ArgumentParser(
        prog="tallyhouse", epilog=_format_job_list(), **parser_kwargs
    )
    subparsers = parser.add_subparsers(
        dest="job", required=True, metavar="job", help="one of those below"
    )
    for name, job in JOBS.items():
        job_parser = subparsers.add_parser(
            name, description=inspect.getdoc(job), **parser_kwargs
        )
        _add_job_options(job_parser, job)
        common = job_parser.add_argument_group("options of every job")
        common.add_argument(
            "--show", type=int, default=20, metavar="N", help="result rows to print"
        )
        common.add_argument(
            "--save",
            metavar="PATH",
            help="write the result to a new Parquet table instead",
        )
        common.add_argument(
            "--local-cores", type=int, metavar="N", help="run on this machine"
        )
        common.add_argument(
            "--conf", type=setting, action="append", default=[], metavar="NAME=VALUE"
        )
    return parser


@contextmanager
def _stop_on_signal() -> Iterator[Event]:
    """Yield an event set on SIGINT or SIGTERM, so streams can drain available data before stopping."""
    stop_event = Event()
    signums = (signal.SIGINT, signal.SIGTERM)
    previous_handlers = [
        signal.signal(signum, lambda *_: stop_event.set()) for signum in signums
    ]
    try:
        yield stop_event
    finally:
        for signum, handler in zip(signums, previous_handlers):
            signal.signal(signum, handler)


def run_job(spark: SparkSession, args: argparse.Namespace) -> DataFrame | None:
    """Run the job selected by the parsed arguments."""
    job = JOBS[args.job]
    interval = getattr(args, "every", None)
    with nullcontext() if interval is None else _stop_on_signal() as stop_event:
        arg_values = vars(args) | {
            "pace": Pace(getattr(args, "batch_size", None), interval, stop_event)
        }
        return job(
            spark,
            **{
                parameter.name: arg_values[parameter.name]
                for parameter in _get_job_parameters(job)
            },
        )


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job, logging events to stderr as JSON lines. Return exit code 1 on invalid input."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    LOGGER.setLevel(logging.INFO)
    spark = build_session(f"tallyhouse {args.job}", args.local_cores, dict(args.conf))
    try:
        result_df = run_job(spark, args)
    except (FileNotFoundError, ValueError) as error:
        report("job_failed", logging.ERROR, job=args.job, error=error)
        return 1
    if result_df is not None and args.save:
        result_df.write.parquet(args.save)
    elif result_df is not None and args.show:
        result_df.show(args.show, truncate=False)
    report("job_finished", job=args.job)
    return 0
