"""CLI entry point: ``python -m cryoledger JOB --data DIR [--store DIR] [--output DIR] ...``."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from pathlib import Path

from cryoledger.jobs import JOBS
from cryoledger.operators.validation import RejectedInputError
from cryoledger.protocol import SiteProtocol
from cryoledger.session import get_or_create_session


def _read_protocol(path: str) -> SiteProtocol:
    try:
        return SiteProtocol.from_json(Path(path).read_text(encoding="utf-8"))
    except (OSError, TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _job_options() -> dict[str, tuple[str, dict]]:
    """Map job parameters to CLI options. The release secret is deliberately not exposed."""
    date_kwargs = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
    file_kwargs = {"type": _read_protocol, "metavar": "FILE"}
    return {
        "store_dir": (
            "--store",
            {"metavar": "DIR", "help": "folder of the snapshot store"},
        ),
        "today": ("--today", {**date_kwargs, "help": "default: the current day"}),
        "since": (
            "--since",
            {**date_kwargs, "help": "first day of entry that counts as new"},
        ),
        "protocol": (
            "--protocol",
            {**file_kwargs, "help": "default: protocol.json in the data folder"},
        ),
        "strict": (
            "--strict",
            {"action": "store_true", "help": "stop on any rejected input"},
        ),
        "paired": (
            "--paired",
            {"action": "store_true", "help": "match whole names only"},
        ),
        "seed": ("--seed", {"type": int, "help": "another seed gives another sample"}),
        "processing_type": (
            "--processing-type",
            {"metavar": "TYPE", "help": "default: Plasma"},
        ),
        "output_dir": (
            "--files",
            {"metavar": "DIR", "help": "new folder for the job's own files"},
        ),
        "vocabulary_path": (
            "--vocabulary",
            {"metavar": "FILE", "help": "a tokenizer's JSON file"},
        ),
    }


def build_parser(jobs: Mapping[str, Callable] = JOBS) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, derived from its docstring and signature."""
    parser = argparse.ArgumentParser(
        prog="cryoledger", description="Run a job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
            argument_default=argparse.SUPPRESS,
        )
        subparser.add_argument(
            "--data", required=True, metavar="DIR", help="folder of the sources"
        )
        subparser.add_argument(
            "--output", metavar="DIR", help="new folder for the result (Parquet)"
        )
        parameters = inspect.signature(job).parameters
        for parameter, (flag, kwargs) in _job_options().items():
            if parameter in parameters:
                subparser.add_argument(flag, dest=parameter, **kwargs)
    return parser


def main(argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] = JOBS) -> int:
    """Run a job and write its result to ``--output`` if given; otherwise show the first rows."""
    options = vars(build_parser(jobs).parse_args(argv))
    job = jobs[options.pop("job")]
    data_dir = options.pop("data")
    output = options.pop("output", "")
    logging.basicConfig(format="%(levelname)s %(message)s")
    try:
        result = job(get_or_create_session(), data_dir, **options)
    except RejectedInputError as error:
        print(f"Nothing was published: {error}", file=sys.stderr)
        return 1
    if output:
        result.write.parquet(output)
    else:
        result.show(truncate=False)
    return 0
