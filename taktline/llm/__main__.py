"""Command-line entry point: ``python -m taktline.llm JOB FOLDER OUTPUT``."""

import argparse
import inspect
from collections.abc import Sequence

from taktline.llm.jobs import JOBS
from taktline.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job on an input folder and write its result."""
    parser = argparse.ArgumentParser(
        prog="python -m taktline.llm", description="Prepare a text corpus for training."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=inspect.getdoc(job).splitlines()[0]
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("folder", help="input folder")
        subparser.add_argument("output", help="new Parquet folder for the result")
    args = parser.parse_args(argv)
    args.job(build_session(), args.folder).write.parquet(args.output)


if __name__ == "__main__":
    main()
