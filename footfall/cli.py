"""Command-line interface with one subcommand per job and options generated from the job's parameters."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from footfall.catalog import JOBS
from footfall.models.learners import LEARNERS, Learner
from footfall.operators.features import FEATURE_SETS, FeatureSet
from footfall.periods import DaySelection, Horizon
from footfall.session import get_session
from footfall.sources.inputs import Feeds, TableLocation, find_tables
from footfall.sources.schemas import SCHEMAS
from footfall.streaming.feeds import BatchingConfig

# argparse options by parameter type. Parameters of other types can only be set from Python.
_OPTIONS = {
    bool: {"action": "store_true"},
    int: {"type": int},
    int | None: {"type": int},
    float: {"type": float},
    str: {},
    str | None: {},
    Sequence[int]: {"type": int, "nargs": "+"},
    Sequence[str]: {"nargs": "+"},
    Sequence[str] | None: {"nargs": "+"},
    Horizon: {
        "nargs": 2,
        "metavar": ("START", "END"),
        "help": "local times written yyyyMMddHHmmss",
    },
    FeatureSet: {"choices": FEATURE_SETS},
    str | Learner: {"choices": LEARNERS},
}

# Parameter types that expand to one CLI option per field.
_FIELD_OPTIONS = {
    DaySelection: {
        "drop_dates": {"nargs": "*"},
        "drop_days_of_month": {"type": int, "nargs": "*"},
        "only_dates": {"nargs": "*"},
    },
    BatchingConfig: {"max_batch_bytes": {"type": int}, "min_batches": {"type": int}},
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    parser = build_parser()
    arguments = parser.parse_args(argv)
    job = JOBS[arguments.job]
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("footfall").setLevel(logging.INFO)
    try:
        job_kwargs = _settings(job, vars(arguments))
        spark = get_session(f"footfall {arguments.job}")
        result_df = job(spark, _inputs(spark, arguments), **job_kwargs)
    except (ValueError, FileNotFoundError, FileExistsError) as error:
        parser.exit(2, f"footfall {arguments.job}: {error}\n")
    if arguments.save:
        result_df.write.parquet(arguments.save)
    else:
        result_df.show(truncate=40)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with a subcommand for each job."""
    parser = argparse.ArgumentParser(
        prog="footfall", description="Forecast head counts at Wi-Fi access points."
    )
    commands = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        command = commands.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        command.add_argument(
            "--input",
            metavar="FOLDER",
            help="holds the tables as NAME.parquet or NAME.csv",
        )
        command.add_argument(
            "--table",
            nargs=2,
            action="append",
            default=[],
            metavar=("NAME", "PATH"),
            help="a table kept elsewhere",
        )
        command.add_argument(
            "--check-formats",
            nargs="+",
            metavar="FORMAT",
            help="how check times are written",
        )
        command.add_argument(
            "--flight-shift",
            type=int,
            metavar="HOURS",
            help="what makes flight times local",
        )
        command.add_argument(
            "--save",
            metavar="PATH",
            help="write the result as new Parquet instead of showing it",
        )
        for parameter in _get_job_parameters(job):
            if parameter.annotation in _FIELD_OPTIONS:
                for field, options in _FIELD_OPTIONS[parameter.annotation].items():
                    command.add_argument(
                        _to_cli_flag(field), default=argparse.SUPPRESS, **options
                    )
            elif parameter.annotation in _OPTIONS:
                required = parameter.default is parameter.empty
                options = _OPTIONS[parameter.annotation]
                command.add_argument(
                    _to_cli_flag(parameter.name),
                    required=required,
                    default=argparse.SUPPRESS,
                    **options,
                )
    return parser


def _get_job_parameters(job: Callable[..., DataFrame]) -> list[inspect.Parameter]:
    """Return the job's parameters, excluding the leading session and inputs."""
    return list(inspect.signature(job).parameters.values())[2:]


def _to_cli_flag(name: str) -> str:
    return "--" + name.replace("_", "-")


def _settings(
    job: Callable[..., DataFrame], cli_args: dict[str, Any]
) -> dict[str, Any]:
    job_kwargs = {}
    for parameter in _get_job_parameters(job):
        name = parameter.name
        param_type = parameter.annotation
        if fields := cli_args.keys() & _FIELD_OPTIONS.get(param_type, {}):
            job_kwargs[name] = param_type(
                **{field: cli_args[field] for field in fields}
            )
        elif name in cli_args and param_type is Horizon:
            job_kwargs[name] = Horizon.parse(*cli_args[name])
        elif name in cli_args:
            job_kwargs[name] = (
                FEATURE_SETS[cli_args[name]]
                if param_type is FeatureSet
                else cli_args[name]
            )
    return job_kwargs


def _inputs(spark: SparkSession, arguments: argparse.Namespace) -> Feeds:
    tables = find_tables(spark, arguments.input) if arguments.input else {}
    for name, path in arguments.table:
        if name not in SCHEMAS:
            raise ValueError(
                f"unknown table {name!r}; choose from {', '.join(SCHEMAS)}"
            )
        tables[name] = TableLocation.of(spark, path)
    return Feeds.of(tables, arguments.check_formats, arguments.flight_shift)
