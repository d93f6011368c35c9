"""The command line: forecast from orders, score with a saved model, watch a landing folder, or run any job."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Sequence

from shelfcast.models.automl import AutoML
from shelfcast.models.regressors import SEED
from shelfcast.models.workflow import WorkflowModel
from shelfcast.operators.orders import YEARS
from shelfcast.plans.catalog import discover_jobs
from shelfcast.plans.inputs import HOLDOUT, HORIZON, WAREHOUSE_DEMAND
from shelfcast.plans.model_search import run_forecast
from shelfcast.session import build_session
from shelfcast.sources.csv_files import stream_order_files
from shelfcast.sources.outputs import Outputs
from shelfcast.streaming.daily_panel import daily_demand_job


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the command."""
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("shelfcast").setLevel(logging.INFO)
    arguments = _build_parser().parse_args(argv)
    arguments.command(arguments)


def _forecast(arguments: argparse.Namespace) -> None:
    """Go from order lines to a leaderboard, accuracy reports and a forecast per warehouse."""
    settings = (
        "max_models",
        "folds",
        "exclude",
        "seed",
        "max_seconds",
        "max_seconds_per_model",
    )
    run_forecast(
        build_session(),
        arguments.orders,
        arguments.output,
        arguments.holdout,
        arguments.horizon,
        arguments.format,
        tuple(arguments.years),
        AutoML(
            WAREHOUSE_DEMAND, **{name: getattr(arguments, name) for name in settings}
        ),
    )


def _score(arguments: argparse.Namespace) -> None:
    """Predict a Parquet table of keys and dates with a saved model."""
    spark = build_session()
    predictions = WorkflowModel.load(arguments.model).transform(
        spark.read.parquet(arguments.rows)
    )
    Outputs(spark, arguments.output).table("predictions", predictions)


def _watch(arguments: argparse.Namespace) -> None:
    """Keep the daily panel current from a landing folder of CSV order files."""
    spark = build_session()
    lines = stream_order_files(spark, arguments.landing)
    job = daily_demand_job(
        lines, Outputs(spark, arguments.output).folder, tuple(arguments.years)
    )
    if arguments.every:
        job.start(arguments.every).awaitTermination()
    else:
        job.catch_up()


def _run(arguments: argparse.Namespace) -> None:
    """Run one job on a folder of input tables, and write what it returns as the table 'result'."""
    job = discover_jobs()[arguments.job]
    options = dict(arguments.set)
    parameters = list(inspect.signature(job).parameters)[2:]
    unknown = sorted(set(options) - set(parameters))
    if unknown:
        raise SystemExit(
            f"{arguments.job} has no parameters {unknown}; it takes {parameters}"
        )
    if "output" in parameters:
        options["output"] = arguments.output
    spark = build_session()
    Outputs(spark, arguments.output).table(
        "result", job(spark, arguments.data, **options)
    )


def _list(arguments: argparse.Namespace) -> None:
    """List the jobs."""
    for name, job in discover_jobs().items():
        print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")


def _setting(text: str) -> tuple[str, object]:
    name, _, value = text.partition("=")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="shelfcast", description="Demand forecasting on Spark."
    )
    commands = parser.add_subparsers(required=True)

    def command(function, writes: bool = True) -> argparse.ArgumentParser:
        sub = commands.add_parser(
            function.__name__.lstrip("_"),
            help=function.__doc__,
            description=function.__doc__,
        )
        sub.set_defaults(command=function)
        if writes:
            sub.add_argument(
                "--output", required=True, help="the folder to publish results in"
            )
        return sub

    forecast = command(_forecast)
    forecast.add_argument(
        "--orders",
        required=True,
        help="the order table, or a folder of delivered CSV files",
    )
    forecast.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    forecast.add_argument(
        "--holdout",
        default=HOLDOUT,
        help="the period to test on (default: %(default)s)",
    )
    forecast.add_argument(
        "--horizon",
        default=HORIZON,
        help="the period to forecast (default: %(default)s)",
    )
    forecast.add_argument("--max-models", type=int, default=3)
    forecast.add_argument("--folds", type=int, default=5)
    forecast.add_argument(
        "--exclude",
        nargs="*",
        default=(),
        metavar="FAMILY",
        help="any of GLM, RF and GBM",
    )
    forecast.add_argument("--seed", type=int, default=SEED)
    forecast.add_argument(
        "--max-seconds", type=float, help="a limit on the time of the whole search"
    )
    forecast.add_argument("--max-seconds-per-model", type=float)

    score = command(_score)
    score.add_argument(
        "--model", required=True, help="a saved model, such as <output>/model"
    )
    score.add_argument("--rows", required=True, help="the Parquet table to predict")

    watch = command(_watch)
    watch.add_argument(
        "--landing", required=True, help="the folder in which order files arrive"
    )
    watch.add_argument(
        "--every",
        help="keep running and look this often, like '5 minutes'; else stop when caught up",
    )

    for sub in (forecast, watch):
        sub.add_argument(
            "--years",
            nargs=2,
            type=int,
            default=YEARS,
            help="the first and the last year to keep",
        )

    run = command(_run)
    run.add_argument("job", choices=discover_jobs(), metavar="JOB")
    run.add_argument("--data", required=True, help="the folder of input tables")
    run.add_argument(
        "--set",
        type=_setting,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a job parameter",
    )

    command(_list, writes=False)
    return parser
