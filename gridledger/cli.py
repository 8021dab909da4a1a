"""Command-line interface with one subcommand per job and one option per job parameter."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date, datetime, timezone
from typing import Any

from gridledger.jobs import QUALITY_GATES, JOBS
from gridledger.quality.gates import has_failure
from gridledger.session import build_session
from gridledger.sources.tables import InvalidInputError
from gridledger.streaming.runner import TriggerConfig

log = logging.getLogger(__name__)

CHECK_FAILED, BAD_INPUT = 1, 2
MAX_DISPLAY_CHARS = 60


def instant(text: str) -> datetime:
    """Parse an ISO date or timestamp, defaulting to UTC if it has no offset."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=timezone.utc)


def positive_integer(text: str) -> int:
    if int(text) < 1:
        raise argparse.ArgumentTypeError(f"{text} isn't positive")
    return int(text)


# Maps a job parameter's type annotation to its `add_argument` keyword arguments.
OPTION_FORMATS: dict[Any, dict[str, Any]] = {
    str: {},
    str | None: {},
    int: {"type": positive_integer},
    int | None: {"type": positive_integer},
    bool: {"action": "store_true"},
    date: {"type": date.fromisoformat},
    date | None: {"type": date.fromisoformat},
    datetime: {"type": instant},
    datetime | None: {"type": instant},
    Sequence[str]: {"nargs": "+"},
    Sequence[int]: {"nargs": "+", "type": int},
    Sequence[datetime]: {"nargs": "+", "type": instant},
}


def _add_option(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    if parameter.annotation is TriggerConfig:
        subparser.add_argument(
            "--files-per-batch", type=positive_integer, help="at most this many"
        )
        subparser.add_argument(
            "--poll-seconds", type=positive_integer, help="keep looking for files"
        )
        return
    required = parameter.default is parameter.empty
    subparser.add_argument(
        f"--{parameter.name.replace('_', '-')}",
        required=required,
        default=parameter.default,
        help=None if required else "default: %(default)s",
        **OPTION_FORMATS[parameter.annotation],
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "gridledger", description="Run a job of the warehouse."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        job_doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=job_doc.splitlines()[0], description=job_doc
        )
        subparser.add_argument("data_dir", help="the folder of input tables")
        subparser.add_argument(
            "--save", metavar="PATH", help="write the result to this new folder"
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            _add_option(subparser, parameter)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and return the exit status."""
    options = vars(build_parser().parse_args(argv))
    job = JOBS[options.pop("job")]
    output_path = options.pop("save")
    if "poll_seconds" in options:
        options["pace"] = TriggerConfig(
            options.pop("files_per_batch"), options.pop("poll_seconds")
        )

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("gridledger").setLevel(logging.INFO)
    try:
        result = job(build_session(), **options)
    except (InvalidInputError, FileNotFoundError) as exc:
        log.error("%s", exc)
        return BAD_INPUT
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show(truncate=MAX_DISPLAY_CHARS)
    return CHECK_FAILED if job in QUALITY_GATES and has_failure(result) else 0
