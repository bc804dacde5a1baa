"""Command-line interface to run jobs, read stored tables, search corpora and query metrics."""

import argparse
import difflib
import inspect
import logging
import sys
from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tillsight.catalogue import Job, discover_jobs
from tillsight.operators.metrics import RefusedRequest
from tillsight.operators.reconcile import ReconciliationError
from tillsight.plans.governance.access import standard_policies
from tillsight.plans.metrics.model import PAYMENTS
from tillsight.plans.provisioning.product import STEPS, provision_data_product
from tillsight.plans.search.indexes import StoredIndex, UnknownAttribute
from tillsight.session import build_session
from tillsight.sources.corpora import CORPORA
from tillsight.sources.policies import GovernedTables
from tillsight.sources.raw import open_tables
from tillsight.sources.stored import MissingTable
from tillsight.sources.warehouse import ROLE_SETTING, Warehouse

_USER_ERRORS = (
    RefusedRequest,
    MissingTable,
    ReconciliationError,
    UnknownAttribute,
    PermissionError,
)
_CORPORA_BY_NAME = {corpus.name.lower(): corpus for corpus in CORPORA}

# Parsers for ``--set`` values, keyed by the job parameter's type annotation.
_PARAMETER_PARSERS = {
    str: str,
    int: int,
    float: float,
    datetime: datetime.fromisoformat,
    date: date.fromisoformat,
    date | None: date.fromisoformat,
    tuple[date, ...]: lambda text: tuple(
        map(date.fromisoformat, filter(None, text.split(",")))
    ),
    Sequence[str]: lambda text: text.split(","),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit status."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.command == "jobs":
        for name, job in sorted(discover_jobs().items()):
            print(f"{name:34}{inspect.getdoc(job).splitlines()[0]}")
        return 0
    if options.command == "run":
        try:
            options.parameters = _parameters(
                options.job, dict(options.set), options.warehouse
            )
        except ValueError as exc:
            parser.error(str(exc))
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("tillsight").setLevel(logging.INFO)
    spark = build_session(options.master, dict(options.conf)).newSession()
    if options.role:
        spark.conf.set(ROLE_SETTING, options.role)
    try:
        result_df = options.action(spark, options)
    except _USER_ERRORS as exc:
        print(f"error: {exc}", file=sys.stderr)
        return 1
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(options.rows, truncate=80)
    return 0


def _job(name: str) -> Job:
    jobs = discover_jobs()
    if name not in jobs:
        hint = (
            ", ".join(difflib.get_close_matches(name, jobs))
            or "one listed by the command jobs"
        )
        raise argparse.ArgumentTypeError(f"no job is called {name!r}; try {hint}")
    return jobs[name]


def _parameters(
    job: Job, raw_values: dict[str, str], warehouse_dir: str | None
) -> dict:
    job_params = inspect.signature(job).parameters
    parsers = {
        n: _PARAMETER_PARSERS[p.annotation]
        for n, p in job_params.items()
        if p.annotation in _PARAMETER_PARSERS
    }
    del parsers["data_dir"]
    if unknown := raw_values.keys() - parsers.keys():
        supported = ", ".join(parsers) or "nothing"
        raise ValueError(
            f"cannot set {', '.join(unknown)}; {job.__name__} takes {supported}"
        )
    values = {name: parsers[name](text) for name, text in raw_values.items()}
    return values | (
        {"warehouse_dir": warehouse_dir} if "warehouse_dir" in job_params else {}
    )


def _require_full_access(spark: SparkSession, options: argparse.Namespace) -> None:
    """Reject roles restricted by an access policy, because jobs read and write all rows."""
    if _open_governed_tables(spark, options).is_restricted:
        raise PermissionError("jobs need a --role that no policy restricts")


def _open_governed_tables(
    spark: SparkSession, options: argparse.Namespace
) -> GovernedTables:
    warehouse = Warehouse(spark, options.warehouse)
    if options.role and not options.warehouse:
        standard_policies(warehouse)
    return warehouse.visible(open_tables(spark, options.data))


def _run(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    _require_full_access(spark, options)
    return options.job(spark, options.data, **options.parameters)


def _provision(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    _require_full_access(spark, options)
    return provision_data_product(spark, options.data, options.warehouse, options.steps)


def _metrics(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    metrics_df = PAYMENTS.query(
        _open_governed_tables(spark, options), options.metrics, options.by
    )
    return metrics_df.orderBy(metrics_df.columns)


def _show(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return Warehouse(spark, options.warehouse).read(options.table)


def _search(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    index = StoredIndex(
        Warehouse(spark, options.warehouse), _CORPORA_BY_NAME[options.corpus]
    )
    return index.search(options.text, dict(options.where)).orderBy("position")


def _setting(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not of the form NAME=VALUE")
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    shared = argparse.ArgumentParser(add_help=False)
    shared.add_argument(
        "--role", help="who is asking; without one, protected rows are hidden"
    )
    shared.add_argument(
        "--output", help="new folder to write the result to, instead of showing it"
    )
    shared.add_argument("--rows", type=int, default=40, help="number of rows to show")
    shared.add_argument(
        "--master", help="Spark master, if spark-submit does not supply it"
    )
    shared.add_argument(
        "--conf", type=_setting, action="append", default=[], metavar="NAME=VALUE"
    )
    raw = argparse.ArgumentParser(add_help=False, parents=[shared])
    raw.add_argument("--data", required=True, help="folder that holds <table>.parquet")
    raw.add_argument(
        "--warehouse", help="folder for stored tables (default: a scratch folder)"
    )
    stored = argparse.ArgumentParser(add_help=False, parents=[shared])
    stored.add_argument(
        "--warehouse", required=True, help="folder of the stored tables"
    )

    parser = argparse.ArgumentParser(prog="tillsight", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("jobs", help="list all jobs")

    run = commands.add_parser("run", parents=[raw], help="run one job")
    run.add_argument("job", type=_job, metavar="JOB")
    run.add_argument(
        "--set",
        type=_setting,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the job; dates in ISO form, lists with commas",
    )
    run.set_defaults(action=_run)

    provision = commands.add_parser(
        "provision", parents=[raw], help="build the data product"
    )
    provision.add_argument("--steps", nargs="+", choices=STEPS, default=STEPS)
    provision.set_defaults(action=_provision)

    metrics = commands.add_parser("metrics", parents=[raw], help="ask the metric model")
    metrics.add_argument(
        "metrics", nargs="+", metavar="METRIC", help="names or synonyms"
    )
    metrics.add_argument("--by", nargs="+", default=[], metavar="DIMENSION")
    metrics.set_defaults(action=_metrics)

    show = commands.add_parser("show", parents=[stored], help="read a stored table")
    show.add_argument("table", metavar="TABLE")
    show.set_defaults(action=_show)

    search = commands.add_parser(
        "search", parents=[stored], help="search a stored index"
    )
    search.add_argument("corpus", choices=_CORPORA_BY_NAME)
    search.add_argument("text", metavar="TEXT")
    search.add_argument(
        "--where", type=_setting, nargs="+", default=[], metavar="NAME=VALUE"
    )
    search.set_defaults(action=_search)
    return parser
