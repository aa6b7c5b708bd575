"""Command-line interface: ``python -m tillmark JOB --data FOLDER``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillmark.errors import TillmarkError
from tillmark.operators.serving import RANKING_COLUMNS
from tillmark.plans import (
    backtest,
    campaigns,
    drift,
    engineering,
    evaluation,
    explanations,
    exploration,
    ingest,
    lookups,
    onboarding,
    quality,
    segmentation,
    serving,
    snapshots,
    training,
    uplift,
    value,
)
from tillmark.runtime import build_session
from tillmark.settings import ChurnDefinition
from tillmark.streaming import jobs as streams

log = logging.getLogger(__name__)

_MODULES = (
    onboarding,
    ingest,
    snapshots,
    quality,
    exploration,
    engineering,
    training,
    backtest,
    explanations,
    evaluation,
    value,
    segmentation,
    serving,
    drift,
    campaigns,
    uplift,
    streams,
    lookups,
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public job functions that require only ``spark`` and ``data_dir``, keyed by name."""
    jobs = {}
    for module in _MODULES:
        for name, function in vars(module).items():
            if (
                inspect.isfunction(function)
                and function.__module__ == module.__name__
                and not name.startswith("_")
            ):
                parameters = inspect.signature(function).parameters.values()
                if [
                    param.name for param in parameters if param.default is param.empty
                ] == ["spark", "data_dir"]:
                    jobs[name] = function
    return jobs


def _build_parser(jobs: dict[str, Callable[..., DataFrame]]) -> argparse.ArgumentParser:
    jobs_help = "\n".join(
        f"  {name}\n      {inspect.getdoc(job).splitlines()[0]}"
        for name, job in jobs.items()
    )
    parser = argparse.ArgumentParser(
        prog="tillmark",
        epilog=f"jobs:\n{jobs_help}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=jobs, metavar="JOB", help="one of the jobs listed below"
    )
    parser.add_argument("--data", required=True, help="the folder of input tables")
    parser.add_argument(
        "--warehouse", dest="warehouse_dir", help="the folder that the job publishes to"
    )
    parser.add_argument(
        "--output",
        help="a new folder for the result as Parquet; without it the first rows are shown",
    )
    parser.add_argument(
        "--cutoff", type=date.fromisoformat, help="the last day that features may see"
    )
    parser.add_argument(
        "--cutoffs",
        type=date.fromisoformat,
        nargs="+",
        help="the cutoffs of a backfill or backtest",
    )
    parser.add_argument(
        "--horizon",
        dest="horizon_days",
        type=int,
        help="the days without a sale that make churn",
    )
    parser.add_argument(
        "--lookback",
        dest="lookback_days",
        type=int,
        help="the days in which an order makes eligible",
    )
    parser.add_argument(
        "--current",
        type=date.fromisoformat,
        help="the cutoff that a drift report examines",
    )
    parser.add_argument(
        "--reference",
        type=date.fromisoformat,
        help="the cutoff that a drift report compares with",
    )
    parser.add_argument(
        "--as-of",
        type=date.fromisoformat,
        help="the last fully observed day, for lapses",
    )
    parser.add_argument(
        "--threshold", type=float, help="the probability from which churn is predicted"
    )
    parser.add_argument(
        "--band-cutoffs", type=float, nargs=2, help="where medium and high risk begin"
    )
    parser.add_argument(
        "--segment", dest="segment_names", nargs="+", help="the segments to look up"
    )
    parser.add_argument(
        "--rank-by",
        nargs="+",
        choices=RANKING_COLUMNS,
        help="what the top customers lead by",
    )
    parser.add_argument("--length", type=int, help="the number of top customers")
    parser.add_argument(
        "--customer",
        dest="customer_ids",
        type=int,
        nargs="+",
        help="the customers to look up",
    )
    parser.add_argument("--table", help="the published table to read")
    parser.add_argument(
        "--skip-build",
        action="store_const",
        const=True,
        help="resume from the staged lines",
    )
    parser.add_argument(
        "--skip-load",
        action="store_const",
        const=True,
        help="resume from the loaded tables",
    )
    return parser


def _build_job_kwargs(
    job: Callable[..., DataFrame], options: dict[str, object]
) -> dict[str, object]:
    """Convert the supplied CLI options to job keyword arguments. Raise ``ValueError`` for unsupported options."""
    job_parameters = inspect.signature(job).parameters
    job_kwargs = {name: value for name, value in options.items() if value is not None}
    if "definition" in job_parameters:
        definition_kwargs = {
            name: job_kwargs.pop(name)
            for name in ("cutoff", "horizon_days", "lookback_days")
            if name in job_kwargs
        }
        job_kwargs["definition"] = ChurnDefinition(**definition_kwargs)
    unsupported_options = sorted(set(job_kwargs) - set(job_parameters))
    if unsupported_options:
        raise ValueError(f"{job.__name__} takes no {', '.join(unsupported_options)}")
    return job_kwargs


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and return its exit code: 0 on success, nonzero on failure."""
    jobs = discover_jobs()
    parser = _build_parser(jobs)
    options = vars(parser.parse_args(argv))
    job = jobs[options.pop("job")]
    data_dir = options.pop("data")
    output_dir = options.pop("output")
    try:
        job_kwargs = _build_job_kwargs(job, options)
    except ValueError as error:
        parser.error(str(error))

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tillmark").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(f"tillmark {job.__name__}")
    try:
        result_df = job(spark, data_dir, **job_kwargs)
    except TillmarkError as error:
        log.error("%s failed: %s", job.__name__, error)
        return 1
    if output_dir:
        result_df.write.parquet(output_dir)
    else:
        result_df.show(truncate=False)
    return 0
