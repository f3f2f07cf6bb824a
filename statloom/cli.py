"""The command line: list the jobs, run one, load raw files, or start a stream."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from statloom.plans import competition, documents, housing, images, schools, weather
from statloom.plans.housing.ingest import ingest_archives, unpack_archives
from statloom.plans.housing.roll import YEARS
from statloom.plans.schools.loading import load_scores
from statloom.session import build_session
from statloom.sources import files
from statloom.sources.stages import publish
from statloom.sources.tables import read_table
from statloom.streaming.leaderboard import maintain_public_scores
from statloom.streaming.scoring import score_assessments, train_score_model
from statloom.streaming.weather import maintain_readings

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: getattr(module, name)
    for module in (housing, schools, competition, weather, images, documents)
    for name in module.__all__
}
TABLES_HELP = "the folder that holds the input tables as <name>.parquet"


def parse_job_options(
    job: Callable[..., DataFrame], settings: Sequence[str], output_dir: str | None
) -> dict[str, Any]:
    """Parse ``name=value`` settings into job kwargs. Values are JSON unless the parameter has a string default."""
    parameters = dict(list(inspect.signature(job).parameters.items())[2:])
    options = {"output_dir": output_dir} if parameters.pop("output_dir", None) else {}
    for setting in settings:
        name, _, value = setting.partition("=")
        if name not in parameters:
            raise SystemExit(
                f"{job.__name__} has no setting {name!r}; it has {list(parameters)}."
            )
        options[name] = (
            value if isinstance(parameters[name].default, str) else json.loads(value)
        )
    return options


def add_job_arguments(
    parser: argparse.ArgumentParser, jobs: Mapping[str, Callable[..., DataFrame]]
) -> None:
    """Add the job arguments to ``parser`` and set its ``command`` to run the selected job."""
    parser.add_argument("job", choices=jobs, metavar="JOB")
    parser.add_argument("--tables", required=True, help=TABLES_HELP)
    parser.add_argument(
        "--output",
        help="a folder for the result and the job's files; without it, some rows are shown",
    )
    parser.add_argument(
        "--set", dest="settings", action="append", default=[], metavar="NAME=VALUE"
    )
    parser.set_defaults(command=_run, jobs=jobs)


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    if args.output and files.exists(spark, f"{args.output}/result"):
        raise SystemExit(f"{args.output} already holds the result of a finished run.")
    job = args.jobs[args.job]
    result = job(
        spark, args.tables, **parse_job_options(job, args.settings, args.output)
    )
    if args.output:
        publish(spark, f"{args.output}/result", result.write.parquet)
    else:
        result.show(truncate=False)


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    ingest_archives(spark, args.archives, args.output).groupBy("yr").count().orderBy(
        "yr"
    ).show()


def _unpack(spark: SparkSession, args: argparse.Namespace) -> None:
    unpack_archives(spark, args.accounts, args.buildings, args.output, args.years)


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    covariates = read_table(spark, args.tables, "school_covariates")
    load_scores(spark, args.files, covariates, args.output, args.multiline).groupBy(
        "problem"
    ).count().show()


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    options = {
        "output_dir": args.output,
        "files_per_batch": args.files_per_batch,
        "interval": args.interval,
    }
    if args.stream == "weather":
        query = maintain_readings(spark, args.inbox, **options)
    elif not args.tables:
        raise SystemExit(f"The {args.stream} stream needs --tables.")
    elif args.stream == "leaderboard":
        query = maintain_public_scores(
            spark,
            args.inbox,
            read_table(spark, args.tables, "school_scores"),
            **options,
        )
    else:
        model_path = f"{args.output}/model.json"
        if not files.exists(spark, model_path):
            train_score_model(spark, args.tables, model_path)
        query = score_assessments(
            spark,
            args.inbox,
            read_table(spark, args.tables, "school_covariates"),
            model_path,
            **options,
        )
    query.awaitTermination()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("statloom", description=__doc__)
    commands = parser.add_subparsers(required=True)
    commands.add_parser("list", help="show the jobs and what they do").set_defaults(
        command=None
    )

    add_job_arguments(commands.add_parser("run", help="run a job"), JOBS)

    ingest = commands.add_parser(
        "ingest-archives", help="turn zipped appraisal files into a cleaned table"
    )
    ingest.add_argument("archives", help="a path or glob of zip archives")
    ingest.add_argument("--output", required=True)
    ingest.set_defaults(command=_ingest)

    unpack = commands.add_parser(
        "unpack-archives", help="turn yearly zip archives into the housing jobs' tables"
    )
    unpack.add_argument(
        "accounts",
        help="a path or glob of the account archives, with {year} for the year",
    )
    unpack.add_argument(
        "buildings", help="the same for the archives of building details"
    )
    unpack.add_argument("--years", nargs="+", type=int, default=YEARS)
    unpack.add_argument("--output", required=True)
    unpack.set_defaults(command=_unpack)

    load = commands.add_parser(
        "load-scores", help="load CSV score files and set bad rows aside"
    )
    load.add_argument("files", nargs="+")
    load.add_argument("--tables", required=True, help=TABLES_HELP)
    load.add_argument("--output", required=True)
    load.add_argument(
        "--multiline",
        action="store_true",
        help="values hold line breaks, so files cannot be split",
    )
    load.set_defaults(command=_load)

    stream = commands.add_parser(
        "stream", help="keep a table current as Parquet files arrive"
    )
    stream.add_argument("stream", choices=("weather", "leaderboard", "scoring"))
    stream.add_argument(
        "--inbox", required=True, help="the folder in which the files arrive"
    )
    stream.add_argument("--output", required=True)
    stream.add_argument("--tables", help=TABLES_HELP)
    stream.add_argument("--files-per-batch", type=int)
    stream.add_argument(
        "--interval",
        help="such as '1 minute', to keep running; by default it stops once caught up",
    )
    stream.set_defaults(command=_stream)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    args = _build_parser().parse_args(argv)
    if args.command is None:
        for name, job in JOBS.items():
            print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("statloom").setLevel(logging.INFO)
    args.command(build_session(), args)
