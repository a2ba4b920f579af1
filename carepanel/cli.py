"""Command-line interface: ``python -m carepanel JOB --data-dir DIR --out-dir DIR``."""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import datetime
from types import ModuleType

from pyspark.sql import DataFrame

from carepanel import plans, streaming
from carepanel.session import build_session
from carepanel.sources.stored import StoredTable

Job = Callable[..., DataFrame]

_JOB_OPTION_NAMES = (
    *("out_dir", "bridge_dir", "landing_dir", "directory_url"),
    *("stale_before", "verify", "withdraw_missing", "load_id"),
)


def discover_jobs(module: ModuleType) -> dict[str, Job]:
    """Return a module's jobs by name: public functions whose first parameters are ``spark`` and ``data_dir``."""
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
        and not name.startswith("_")
    }


def get_available_jobs() -> dict[str, Job]:
    """Return all jobs that process the health publications, keyed by name."""
    jobs = {}
    for package in (plans, streaming):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            jobs |= discover_jobs(importlib.import_module(module.name))
    return dict(sorted(jobs.items()))


def _build_parser(jobs: dict[str, Job]) -> argparse.ArgumentParser:
    jobs_help = "\n".join(
        f"  {name}\n      {inspect.getdoc(job).splitlines()[0]}"
        for name, job in jobs.items()
    )
    parser = argparse.ArgumentParser(
        prog="carepanel",
        description="Run one job over the raw tables of a location.",
        epilog=f"jobs:\n{jobs_help}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=jobs, metavar="JOB", help="one of the jobs listed below"
    )
    parser.add_argument("--data-dir", required=True, help="location of the raw tables")
    parser.add_argument(
        "--out-dir",
        help="location for stored tables; without it the first rows are shown",
    )
    parser.add_argument(
        "--bridge-dir",
        help="output location of an earlier org_area_bridge run, to reuse its bridge",
    )
    parser.add_argument(
        "--landing-dir", help="folder of files for the jobs that import or load them"
    )
    parser.add_argument(
        "--verify",
        action="store_true",
        help="also compare CSV files whose size and time are known",
    )
    parser.add_argument(
        "--withdraw-missing",
        action="store_true",
        help="take out the rows of CSV files that have gone",
    )
    parser.add_argument(
        "--load-id", help="the load of CSV files to undo, as csv_load_history names it"
    )
    parser.add_argument(
        "--directory-url",
        help="address below which the directory has a record per organisation",
    )
    parser.add_argument(
        "--stale-before",
        type=datetime.fromisoformat,
        help="fetch older pages and records again",
    )
    parser.add_argument("--master", help="Spark master, if not set by spark-submit")
    return parser


def main(argv: Sequence[str] | None = None, jobs: dict[str, Job] | None = None) -> None:
    """Run a job and write its result to ``<out-dir>/results/<job>``."""
    jobs = jobs or get_available_jobs()
    parser = _build_parser(jobs)
    args = parser.parse_args(argv)
    job = jobs[args.job]
    job_params = inspect.signature(job).parameters
    job_kwargs = {
        name: getattr(args, name) for name in _JOB_OPTION_NAMES if getattr(args, name)
    }
    if "out_dir" not in job_params:
        job_kwargs.pop("out_dir", None)
    try:
        inspect.signature(job).bind(None, args.data_dir, **job_kwargs)
    except TypeError as error:
        parser.error(f"{args.job}: {error}")
    logging.basicConfig(format="%(message)s")
    logging.getLogger("carepanel").setLevel(logging.INFO)

    spark = build_session(args.master)
    result_df = job(spark, args.data_dir, **job_kwargs)
    if args.out_dir:
        output_path = f"{args.out_dir}/results/{args.job}"
        print(
            f"{StoredTable(spark, output_path).replace(result_df).count()} rows stored in {output_path}"
        )
    else:
        result_df.show(truncate=False)
