"""Run any job from the command line: ``python -m liftline JOB DATA_DIR [options]``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from liftline.plans import (
    audit,
    campaign,
    evaluation,
    experiment,
    explanations,
    features,
    forecast,
    ingestion,
    promotion,
    refresh,
    requests,
    scoring,
    segments,
    targeting,
    tiers,
    training,
)
from liftline.plans.stages import STAGES
from liftline.session import build_session
from liftline.streaming import purchases as purchase_streams
from liftline.streaming import requests as request_streams
from liftline.streaming.runner import Pace

_JOB_MODULES = (
    campaign,
    ingestion,
    audit,
    features,
    refresh,
    tiers,
    forecast,
    experiment,
    segments,
    training,
    promotion,
    evaluation,
    targeting,
    scoring,
    explanations,
    requests,
    purchase_streams,
    request_streams,
)

# Job parameters exposed as command-line options. Each job gets only those in its signature.
OPTIONS = {
    "out_dir": {
        "help": "output folder (default: a new one under spark.checkpoint.dir)"
    },
    "bundle_dir": {"help": "a saved model bundle to use instead of forest_trees"},
    "stage": {"choices": list(STAGES), "help": "the stage to run"},
    "budget_pct": {
        "type": int,
        "help": "percentage of the customers who can be contacted",
    },
    "level": {
        "help": "the column of products to group by, such as department or brand_id"
    },
    "algos": {"nargs": "+", "help": "the models to compare"},
    "seconds": {"type": float, "help": "time budget of the search, per arm"},
    "shards": {"nargs": "+", "help": "the purchase shards, oldest first"},
    "tables": {"nargs": "+", "help": "the tables to audit"},
    "strict": {"action": "store_true", "help": "fail on unreadable values"},
}


def discover_jobs(
    modules: Sequence[ModuleType] = _JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return jobs by name. A job is a public function whose first parameters are ``spark, data_dir``."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def build_parser(
    modules: Sequence[ModuleType] = _JOB_MODULES, options: Mapping[str, dict] = OPTIONS
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, using the job's docstring as help text."""
    parser = argparse.ArgumentParser(prog="liftline", description="Run a job on Spark.")
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in discover_jobs(modules).items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
            argument_default=argparse.SUPPRESS,
        )
        subparser.add_argument(
            "data_dir", help="folder with one <table>.parquet per raw table"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="result rows to print"
        )
        subparser.add_argument(
            "--conf",
            action="append",
            default=[],
            metavar="KEY=VALUE",
            type=lambda setting: setting.partition("=")[::2],
            help="a Spark setting, such as spark.liftline.maxCategories=50000",
        )
        parameters = inspect.signature(job).parameters
        for option in (option for option in options if option in parameters):
            required = parameters[option].default is inspect.Parameter.empty
            flag = "--" + option.replace("_", "-")
            subparser.add_argument(flag, required=required, **options[option])
        if "pace" in parameters:
            subparser.add_argument(
                "--every",
                dest="pace",
                metavar="INTERVAL",
                type=lambda interval: Pace(every=interval),
                help="keep watching for files at this interval, such as '1 minute'",
            )
    return parser


def main(
    argv: Sequence[str] | None = None,
    modules: Sequence[ModuleType] = _JOB_MODULES,
    options: Mapping[str, dict] = OPTIONS,
) -> None:
    """Parse the arguments, run the selected job and print the first rows of its result."""
    args = vars(build_parser(modules, options).parse_args(argv))
    job = discover_jobs(modules)[args.pop("job")]
    n_rows = args.pop("show")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("liftline").setLevel(logging.INFO)
    spark = build_session(settings=dict(args.pop("conf")))
    job(spark, **args).show(n_rows, truncate=False)
