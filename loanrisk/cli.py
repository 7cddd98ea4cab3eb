"""CLI entry points. ``python -m loanrisk`` runs the full analysis; ``python -m loanrisk.cli`` runs a single job."""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence
from importlib import import_module
from pkgutil import iter_modules
from typing import NoReturn

from pyspark.sql import DataFrame

from loanrisk import plans, streaming
from loanrisk.plans.exports import loan_risk_report
from loanrisk.runtime.session import get_session
from loanrisk.sources.store import Store

MAX_DISPLAY_ROWS = 40


class _Parser(argparse.ArgumentParser):
    def error(self, message: str) -> NoReturn:
        self.print_usage(sys.stderr)
        self.exit(1, f"{self.prog}: {message}\n")


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs by name: public functions in ``plans`` and ``streaming`` whose first parameter is ``spark``."""
    jobs_by_name = {}
    for package in (plans, streaming):
        for module in iter_modules(package.__path__, f"{package.__name__}."):
            for name, function in inspect.getmembers(
                import_module(module.name), inspect.isfunction
            ):
                takes_session = list(inspect.signature(function).parameters)[:1] == [
                    "spark"
                ]
                if (
                    takes_session
                    and function.__module__ == module.name
                    and not name.startswith("_")
                ):
                    jobs_by_name[name] = function
    return jobs_by_name


def report(argv: Sequence[str] | None = None) -> None:
    parser = _Parser(
        prog="python -m loanrisk", description=_get_job_summary(loan_risk_report)
    )
    parser.add_argument("csv_path", help="a CSV export of loans, or a folder of them")
    parser.add_argument("--output", help="the folder for the result tables")
    parser.add_argument(
        "--ignore-ids",
        action="store_true",
        help="for exports whose id column is absent or empty",
    )
    args = parser.parse_args(argv)

    store = Store(get_session(), args.output)
    loan_risk_report(store.spark, args.csv_path, store.root, ignore_ids=args.ignore_ids)
    for name in ("row_counts", "rejected_lines", "classes", "metrics", "forecast"):
        print(name)
        store.read(name).show(MAX_DISPLAY_ROWS, truncate=False)
    print(f"The results are in {store.root}")


def run_job(argv: Sequence[str] | None = None) -> None:
    available_jobs = jobs()
    parser = _Parser(
        prog="python -m loanrisk.cli",
        description="Run one job and publish what it returns as a table with the job's name.",
        epilog="jobs:\n"
        + "\n".join(
            f"  {name:28}{_get_job_summary(job)}"
            for name, job in available_jobs.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=available_jobs, metavar="job")
    parser.add_argument(
        "path", help="the data folder or, for the CSV jobs, the exports"
    )
    parser.add_argument(
        "--output",
        help="the folder for the result and for whatever else the job stores",
    )
    parser.add_argument(
        "--models",
        help="for forecasts: the output of model_save_and_score, to use instead of a fit",
    )
    parser.add_argument(
        "--history",
        help="for csv_forecast_export without --models: the data folder to fit on",
    )
    parser.add_argument(
        "--ignore-ids",
        action="store_true",
        help="for exports whose id column is absent or empty",
    )
    args = parser.parse_args(argv)
    job = available_jobs[args.job]
    parameters = inspect.signature(job).parameters
    if args.models and "models" not in parameters:
        parser.error(f"{args.job} cannot use saved models")

    store = Store(get_session(), args.output)
    options = {**vars(args), "output": store.root}
    result = job(
        store.spark,
        args.path,
        **{name: options[name] for name in options.keys() & parameters.keys()},
    )
    store.publish(**{args.job: result}).read(args.job).show(
        MAX_DISPLAY_ROWS, truncate=False
    )
    print(f"The results are in {store.root}")


def _get_job_summary(job: Callable) -> str:
    return inspect.getdoc(job).splitlines()[0]


if __name__ == "__main__":
    run_job()
