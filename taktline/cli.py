"""Command-line interface: ``python -m taktline list | run | import``."""

import argparse
import inspect
import tomllib
from collections.abc import Sequence
from datetime import UTC, date, datetime
from pathlib import Path

from pyspark.errors import AnalysisException

from taktline.config import DEFAULT_RUN_AT, PlantConfig
from taktline.incremental.imports import import_exports
from taktline.plans.catalog import JOBS
from taktline.session import build_session
from taktline.sinks.sheets import SHEET_FORMATS
from taktline.sources.defaults import write_default_tables
from taktline.sources.tabs import TABS, MissingColumnsError


def _load_config(path: str) -> PlantConfig:
    try:
        settings = tomllib.loads(Path(path).read_text(encoding="utf-8"))
        tuple_settings = {
            name: tuple(value)
            for name, value in settings.items()
            if isinstance(value, list)
        }
        return PlantConfig(**settings | tuple_settings)
    except (OSError, TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _parse_run_time(text: str) -> datetime:
    return datetime.now(UTC) if text == "now" else datetime.fromisoformat(text)


_REQUIRED_DATE_OPTION = {"type": date.fromisoformat, "required": True}

# argparse settings for each additional job parameter. The CLI never uses the jobs' fixed default dates.
_JOB_OPTIONS = {
    "output": {"help": "folder that the job stores its outputs in"},
    "run_at": {
        "type": _parse_run_time,
        "help": "time of the run, in UTC unless it has an offset, or 'now'",
    },
    "since": {
        **_REQUIRED_DATE_OPTION,
        "help": "first day of arrival of the rows to merge",
    },
    "split_day": {**_REQUIRED_DATE_OPTION, "help": "first day that is not trained on"},
    "period": {
        **_REQUIRED_DATE_OPTION,
        "nargs": 2,
        "metavar": ("FIRST", "LAST"),
        "help": "days to cover",
    },
    "file_format": {
        "choices": list(SHEET_FORMATS),
        "help": "format of the published outputs",
    },
    "files_per_batch": {"type": int, "help": "most input files in one micro-batch"},
    "tab": {"choices": list(TABS), "help": "tab to export"},
    "config": {"type": _load_config, "help": "TOML file with PlantConfig settings"},
}


def _get_job_summary(name: str) -> str:
    return inspect.getdoc(JOBS[name]).splitlines()[0]


def _list_jobs(_: argparse.Namespace) -> None:
    for name in JOBS:
        print(f"{name:30}{_get_job_summary(name)}")


def _run_job(arguments: argparse.Namespace) -> None:
    options = {
        name: value
        for name, value in vars(arguments).items()
        if name in _JOB_OPTIONS and value is not None
    }
    result = JOBS[arguments.job](build_session(), arguments.folder, **options)
    if arguments.save:
        result.write.parquet(arguments.save)
    else:
        result.show(arguments.show, truncate=40)


def _import_exports(arguments: argparse.Namespace) -> None:
    spark = build_session()
    import_exports(
        spark,
        arguments.exports,
        arguments.folder,
        arguments.loaded_at,
        arguments.file_format,
    )
    write_default_tables(spark, arguments.folder)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="taktline", description="Production, downtime and OEE analytics."
    )
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser("list", help="list the jobs").set_defaults(command=_list_jobs)

    job_subparsers = subparsers.add_parser("run", help="run a job").add_subparsers(
        dest="job", metavar="JOB", required=True
    )
    for name, job in JOBS.items():
        job_parser = job_subparsers.add_parser(name, description=inspect.getdoc(job))
        job_parser.set_defaults(command=_run_job)
        job_parser.add_argument("folder", help="input folder")
        job_parser.add_argument(
            "--save",
            help="write the result to this new Parquet folder instead of showing it",
        )
        job_parser.add_argument("--show", type=int, default=20, help="rows to show")
        for param in list(inspect.signature(job).parameters.values())[2:]:
            default = "now" if param.default is DEFAULT_RUN_AT else None
            job_parser.add_argument(
                "--" + param.name.replace("_", "-"),
                default=default,
                **_JOB_OPTIONS[param.name],
            )

    import_parser = subparsers.add_parser(
        "import", help="build or update an input folder from exports of the four tabs"
    )
    import_parser.set_defaults(command=_import_exports)
    import_parser.add_argument(
        "exports",
        help="folder with lots.csv, stops.csv, standards.csv and injection_log.csv",
    )
    import_parser.add_argument(
        "folder", help="input folder; the tabs that it has are replaced"
    )
    import_parser.add_argument(
        "--loaded-at",
        type=datetime.fromisoformat,
        required=True,
        help="plant time of the export",
    )
    import_parser.add_argument(
        "--file-format",
        choices=["csv", "parquet"],
        default="csv",
        help="format of the exports",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. Exit with a message and status 1 on a missing table or column, or an existing output path."""
    arguments = _build_parser().parse_args(argv)
    try:
        arguments.command(arguments)
    except MissingColumnsError as error:
        raise SystemExit(f"taktline: {error}") from error
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "PATH_ALREADY_EXISTS"):
            raise
        raise SystemExit(f"taktline: {error.getMessage()}") from error
