"""Load, publish, report on and stream marketplace data."""

import argparse
import inspect
import json
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from stallwise.catalog import QUERIES
from stallwise.plans.churn_study import rescore_customers
from stallwise.plans.loading import load_database, load_warehouse
from stallwise.selection import Selection
from stallwise.session import build_session, create_local_df
from stallwise.sources.database import Database
from stallwise.sources.exports import read_export
from stallwise.sources.schemas import EXPORTS
from stallwise.sources.tables import replace_table
from stallwise.sources.versions import VersionSnapshot
from stallwise.streaming.churn_labels import ChurnLabels
from stallwise.streaming.delivery_reviews import DeliveryReviews
from stallwise.streaming.funnel import OrderFunnel
from stallwise.streaming.ingest import CustomersIngest, OrdersIngest
from stallwise.streaming.job import IncrementalJob
from stallwise.streaming.keyed_table import list_superseded_runs
from stallwise.streaming.payment_mix import PaymentMix
from stallwise.streaming.sales import CustomerSpend, MonthlyRevenue
from stallwise.warehouse import Load, open_warehouse

STREAMING_JOBS = {
    "orders": OrdersIngest,
    "customers": CustomersIngest,
    "order_funnel": OrderFunnel,
    "payment_mix": PaymentMix,
    "churn_labels": ChurnLabels,
    "delivery_reviews": DeliveryReviews,
}
SALES_STREAMING_JOBS = {
    "monthly_revenue": MonthlyRevenue,
    "customer_spend": CustomerSpend,
}
# Jobs that also support manual batch merges, mapped to their source export.
MERGED_EXPORTS = {
    "orders": "orders",
    "customers": "customers",
    "order_funnel": "orders",
    "churn_labels": "orders",
    "monthly_revenue": "items",
    "customer_spend": "items",
}
_FOLDER_HELP = "a stored warehouse or a folder of raw exports"
_SOURCE_HELP = (
    "a stored warehouse, a folder of raw exports or the JDBC address of a database"
)


def _load(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return load_warehouse(
        spark,
        args.raw,
        args.warehouse,
        with_sales=args.with_sales,
        buckets=args.buckets,
        file_names=dict(args.file),
        single_line=args.single_line,
    )


def _database(url: str, args: argparse.Namespace) -> Database:
    return Database(
        url,
        json.loads(args.properties.read_text()) if args.properties else {},
        args.connections,
    )


def _source(args: argparse.Namespace) -> str | Database:
    return (
        _database(args.folder, args) if args.folder.startswith("jdbc:") else args.folder
    )


def _publish(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return load_database(
        spark, open_warehouse(spark, args.folder), _database(args.url, args)
    )


def _run_query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    query = QUERIES[args.query]
    selection = Selection(args.first_month, args.last_month, args.state)
    query_params, filter_kwargs = inspect.signature(query).parameters, {}
    if selection != Selection():
        filter_kwargs = {"selection": selection, "selections": {"selected": selection}}
        if filter_kwargs.keys().isdisjoint(query_params):
            raise SystemExit(f"{args.query} takes no period or state")
    kwargs = {
        name: value
        for name, value in (filter_kwargs | {"target": args.target}).items()
        if name in query_params
    }
    result = query(spark, _source(args), **kwargs)
    return (
        replace_table(result, args.target, args.query)
        if args.target and "target" not in query_params
        else result
    )


def _run_sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    warehouse = Selection(args.first_month, args.last_month, args.state).of(
        open_warehouse(spark, _source(args))
    )
    (warehouse.by_person() if args.by_person else warehouse).register_views()
    return spark.sql(args.statement)


def _list_superseded(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    paths = VersionSnapshot(spark, args.folder).superseded() + list_superseded_runs(
        spark, args.folder
    )
    return create_local_df(spark, zip(paths), "path string")


def _score(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return rescore_customers(
        open_warehouse(spark, args.folder), args.study, args.target
    )


def _create_job(spark: SparkSession, args: argparse.Namespace) -> IncrementalJob:
    if args.job in STREAMING_JOBS:
        return STREAMING_JOBS[args.job](spark, args.target)
    if not args.orders:
        return SALES_STREAMING_JOBS[args.job](spark, args.target)
    load = Load.current(spark, args.orders)
    orders = (
        load.read_table("orders")
        if load
        else open_warehouse(spark, args.orders)["orders"]
    )
    return SALES_STREAMING_JOBS[args.job](
        spark, args.target, orders, load and load.path.rpartition("/")[2]
    )


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    job = _create_job(spark, args)
    job.start(args.landing, args.files_per_batch, args.every).awaitTermination()
    return job.result()


def _merge(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    batch = read_export(spark, args.export, EXPORTS[MERGED_EXPORTS[args.job]])
    job = _create_job(spark, args)
    job.apply(batch, args.batch)
    return job.result()


def _parse_export_arg(assignment: str) -> tuple[str, str]:
    table, _, file_name = assignment.partition("=")
    if table not in EXPORTS or not file_name:
        raise argparse.ArgumentTypeError(
            f"expected TABLE=NAME, with TABLE one of {', '.join(EXPORTS)}"
        )
    return table, file_name


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="stallwise", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name and describe every query")

    def add_command(name: str, handler, help_text: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.add_argument(
            "--rows", type=int, default=50, help="how many rows of the result to print"
        )
        subparser.set_defaults(action=handler)
        return subparser

    load = add_command(
        "load", _load, "clean the raw exports into a warehouse, replacing its last load"
    )
    load.add_argument("raw", help="the folder of raw exports")
    load.add_argument("warehouse", help="the folder of the warehouse")
    load.add_argument(
        "--with-sales", action="store_true", help="also store the sales fact"
    )
    load.add_argument(
        "--buckets",
        type=int,
        help="bucket by order, so that reports join without a shuffle",
    )
    load.add_argument(
        "--file",
        type=_parse_export_arg,
        action="append",
        default=[],
        metavar="TABLE=NAME",
    )
    load.add_argument(
        "--single-line",
        nargs="+",
        default=[],
        choices=EXPORTS,
        help="CSV without quoted line breaks",
    )

    publish = add_command(
        "publish", _publish, "replace the clean tables in a relational database"
    )
    publish.add_argument("folder", help=_FOLDER_HELP)
    publish.add_argument("url", help="the JDBC address of the database")

    run = add_command("run", _run_query, "run one query")
    run.add_argument(
        "query",
        choices=QUERIES,
        metavar="query",
        help="a name shown by the list command",
    )
    run.add_argument("folder", help=_SOURCE_HELP)
    run.add_argument("--target", help="the folder in which to store the result")

    sql = add_command(
        "sql", _run_sql, "run Spark SQL over the clean tables and the sales fact"
    )
    sql.add_argument("folder", help=_SOURCE_HELP)
    sql.add_argument("statement")
    sql.add_argument(
        "--by-person",
        action="store_true",
        help="let customer_id name a person instead of an account",
    )

    for command in (publish, run, sql):
        command.add_argument(
            "--properties",
            type=Path,
            help="a JSON file of JDBC properties, such as the login",
        )
        command.add_argument(
            "--connections",
            type=int,
            default=Database.max_connections,
            help="at most, per table",
        )
    for query_command in (run, sql):
        query_command.add_argument(
            "--from",
            dest="first_month",
            metavar="YYYY-MM",
            help="the first purchase month",
        )
        query_command.add_argument(
            "--to", dest="last_month", metavar="YYYY-MM", help="the last purchase month"
        )
        query_command.add_argument("--state", help="the state of the customers")

    superseded = add_command(
        "superseded",
        _list_superseded,
        "list the replaced versions that a retention job may remove",
    )
    superseded.add_argument("folder", help="a warehouse or the target of a job")

    score = add_command(
        "score", _score, "score customers with the model of an earlier churn study"
    )
    score.add_argument("folder", help=_FOLDER_HELP)
    score.add_argument("study", help="the target folder of churn_model_run")
    score.add_argument("target", help="the folder in which to store the scores")

    stream = add_command(
        "stream", _run_stream, "keep a stored result current from landing exports"
    )
    stream.add_argument("job", choices=[*STREAMING_JOBS, *SALES_STREAMING_JOBS])
    stream.add_argument(
        "landing", help="the folder whose raw_* subfolders receive the exports"
    )
    stream.add_argument(
        "--every",
        help='keep running at an interval such as "5 minutes", instead of catching up once',
    )
    stream.add_argument("--files-per-batch", type=int)

    merge = add_command("merge", _merge, "update a stored result from one export")
    merge.add_argument("job", choices=MERGED_EXPORTS)
    merge.add_argument("export", help="a CSV or .parquet file or folder")
    merge.add_argument(
        "--batch",
        required=True,
        help="a name for this export; one that is already in changes nothing",
    )

    for job_command in (stream, merge):
        job_command.add_argument(
            "target", help="the folder of this job's tables and checkpoint"
        )
        job_command.add_argument(
            "--orders",
            help=f"{_FOLDER_HELP}, with new orders for a job that follows units",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and print the first rows of its result."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in QUERIES.items():
            print(f"{name:36}{inspect.getdoc(query).splitlines()[0]}")
    else:
        args.action(build_session(), args).show(args.rows, truncate=False)
