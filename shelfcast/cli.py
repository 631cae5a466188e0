"""Run a batch job or a stream from the command line."""

from __future__ import annotations

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date, datetime

from shelfcast.plans.catalog import JOBS
from shelfcast.session import build_session
from shelfcast.sources.inputs import open_workspace
from shelfcast.streaming.catalog import STREAMS

# argparse settings for job parameters, keyed by type annotation. Other types are parsed as strings.
_OPTION_KWARGS = {
    "int": {"type": int},
    "date": {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    "datetime": {"type": datetime.fromisoformat, "metavar": "YYYY-MM-DD[THH:MM]"},
    "datetime | None": {
        "type": datetime.fromisoformat,
        "metavar": "YYYY-MM-DD[THH:MM]",
    },
    "Sequence[int]": {"type": int, "nargs": "+"},
    "Sequence[str]": {"nargs": "+"},
    "Callable[[], TextModel] | None": {
        "type": pkgutil.resolve_name,
        "metavar": "MODULE:FUNCTION",
    },
}
_OPTION_HELP = {
    "source": "folder of input tables, or a warehouse",
    "output": "warehouse to write to",
}


def _add_job_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    """Add an option per job parameter. Dates are required so a scheduled job can't keep rerunning a fixed day."""
    for name, parameter in list(inspect.signature(job).parameters.items())[1:]:
        required = parameter.default is parameter.empty or isinstance(
            parameter.default, date
        )
        parser.add_argument(
            f"--{name.replace('_', '-')}",
            required=required,
            default=argparse.SUPPRESS,
            help=_OPTION_HELP.get(
                name,
                (
                    None
                    if required
                    else f"default: {parameter.default}".replace("%", "%%")
                ),
            ),
            **_OPTION_KWARGS.get(parameter.annotation, {}),
        )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="shelfcast", description=__doc__)
    parser.add_argument(
        "--master", help="such as 'local[*]'; leave it out under spark-submit"
    )
    commands = parser.add_subparsers(dest="command", required=True)

    jobs = commands.add_parser("run", help="run a batch job").add_subparsers(
        dest="name", required=True, metavar="JOB"
    )
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        job_parser = jobs.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        job_parser.add_argument(
            "--save",
            metavar="PATH",
            help="write the result as Parquet instead of showing it",
        )
        _add_job_options(job_parser, job)

    stream = commands.add_parser(
        "stream",
        help="keep a table current from the files in a warehouse's landing area",
    )
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument(
        "--source", required=True, help="where the tables that aren't streamed are read"
    )
    stream.add_argument("--output", required=True, help=_OPTION_HELP["output"])
    trigger = stream.add_mutually_exclusive_group()
    trigger.add_argument(
        "--interval",
        default=argparse.SUPPRESS,
        help="such as '5 minutes'; each stream has a default",
    )
    trigger.add_argument("--once", action="store_true", help="catch up and stop")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("shelfcast").setLevel(logging.INFO)
    spark = build_session(options.pop("master"))
    command = options.pop("command")
    name = options.pop("name")
    if command == "stream":
        inputs, warehouse = open_workspace(
            spark, options.pop("source"), options.pop("output")
        )
        if options.pop("once"):
            STREAMS[name].catch_up(inputs, warehouse)
        else:
            STREAMS[name].start(inputs, warehouse, **options)
            spark.streams.awaitAnyTermination()
        return
    save_path = options.pop("save")
    result_df = JOBS[name](spark, **options)
    if save_path:
        result_df.write.parquet(save_path)
    else:
        result_df.show(truncate=40)
