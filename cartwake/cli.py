"""Cart abandonment analytics on Spark."""

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import asdict, replace
from datetime import date
from decimal import Decimal
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from cartwake import schemas
from cartwake.catalog import get_all_queries
from cartwake.functions.offers import DEFAULT_OFFER_LIMITS, OfferLimits
from cartwake.functions.times import ISO_MICROSECONDS
from cartwake.operators.carts import CartRules, Valuation
from cartwake.plans import backfill
from cartwake.plans.daily import BOTH, PROMOTION, TREND, DailyOutput, run_daily_job
from cartwake.plans.insights import run_insights
from cartwake.plans.merges import CustomerTable, EventTable
from cartwake.plans.outputs import promo_segments
from cartwake.quality.files import audit_files
from cartwake.session import get_session
from cartwake.sources import archive, landing, published, tables, uploads
from cartwake.sources.lake import Lake
from cartwake.sources.raw import MissingCustomersError, UnreadableInputError
from cartwake.streaming.carts import IdleCartAlerts, OpenCartLines
from cartwake.streaming.files import RawIngest, start_refresh
from cartwake.streaming.journeys import AddToCheckout, Visits
from cartwake.streaming.monitors import FailureWindows, RegionOrders
from cartwake.workspace import temporary_steps

Command = Callable[[SparkSession, argparse.Namespace], int | None]

_STREAMING_TABLES = {
    "open-carts": OpenCartLines,
    "idle-carts": IdleCartAlerts,
    "visits": Visits,
    "add-to-checkout": AddToCheckout,
    "failure-windows": FailureWindows,
    "region-orders": RegionOrders,
}
_MERGED_TABLES = {
    "customers": (CustomerTable, schemas.CUSTOMERS),
    "events": (EventTable, schemas.ACTIVITY),
}


def _lake(args: argparse.Namespace) -> Lake:
    return Lake(args.lake, args.customer_root)


def _print_json(record: object) -> None:
    print(json.dumps(asdict(record), default=str))


def _write_or_show(df: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        df.write.save(
            args.output, args.format, header=True, timestampNTZFormat=ISO_MICROSECONDS
        )
    else:
        df.show(args.rows, truncate=40)


def _build_promotion_output(args: argparse.Namespace) -> DailyOutput:
    rules = CartRules(
        include_failed=not args.ignore_failed,
        valuation=Valuation.EXTENDED if args.times_quantity else Valuation.UNIT_PRICE,
    )
    limits = OfferLimits(max_bucket5_value=args.bucket_limit)
    return replace(PROMOTION, build=partial(promo_segments, rules=rules, limits=limits))


def _run_promotion(spark: SparkSession, args: argparse.Namespace) -> None:
    _publish_outputs([_build_promotion_output(args), *args.also], spark, args)


def _publish_outputs(
    outputs: list[DailyOutput], spark: SparkSession, args: argparse.Namespace
) -> None:
    for report in run_daily_job(spark, _lake(args), outputs, args.day, args.strict):
        _print_json(report)


def _run_backfill(spark: SparkSession, args: argparse.Namespace) -> int:
    outputs = _build_promotion_output(args), TREND
    failed_days = backfill.run_backfill(
        spark, _lake(args), args.first, args.last, outputs=outputs
    )
    print(json.dumps({"failed_days": failed_days}, default=str))
    return 1 if failed_days else 0


def _run_refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    outputs = _build_promotion_output(args), TREND
    start_refresh(
        spark, _lake(args), args.state, args.every, outputs
    ).awaitTermination()


def _run_ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    RawIngest(spark, _lake(args), args.state).start(args.every).awaitTermination()


def _live(spark: SparkSession, args: argparse.Namespace) -> None:
    job_cls = _STREAMING_TABLES[args.table]
    if job_cls is not RegionOrders:
        job = job_cls(spark, args.state)
    elif args.customers:
        job = job_cls(
            spark,
            args.state,
            spark.read.schema(schemas.CUSTOMERS).parquet(args.customers),
        )
    else:
        raise MissingCustomersError("region-orders needs --customers")
    events = spark.readStream.schema(schemas.ACTIVITY).parquet(args.events)
    job.start(events, args.every).awaitTermination()
    _write_or_show(job.read(), args)


def _run_land(spark: SparkSession, args: argparse.Namespace) -> None:
    _print_json(landing.land_customers(tables.customers(spark, args.data), _lake(args)))
    _print_json(landing.land_activity(tables.activity(spark, args.data), _lake(args)))


def _run_upload(spark: SparkSession, args: argparse.Namespace) -> int:
    events = tables.activity(spark, args.data)
    customers = tables.customers(spark, args.data)
    receipts = uploads.upload_batches(events, customers, _lake(args))
    reconciled = uploads.reconcile_receipts(receipts, _lake(args))
    _write_or_show(reconciled, args)
    failed_uploads = reconciled.where(
        f"is_contradicted OR status_code != {schemas.UPLOAD_SENT}"
    )
    return 0 if failed_uploads.isEmpty() else 1


def _run_audit(spark: SparkSession, args: argparse.Namespace) -> int:
    audit = audit_files(spark, _lake(args))
    print(json.dumps(audit.totals))
    return 0 if audit.has_customers else 1


def _run_insights(spark: SparkSession, args: argparse.Namespace) -> None:
    _write_or_show(run_insights(spark, _lake(args), args.state), args)


def _run_restore(spark: SparkSession, args: argparse.Namespace) -> None:
    archive.restore_lake(spark, args.data, _lake(args))


def _merge(spark: SparkSession, args: argparse.Namespace) -> None:
    table_cls, schema = _MERGED_TABLES[args.table]
    table = table_cls(spark, args.into)
    for input_path in args.load:
        table.merge(spark.read.schema(schema).parquet(input_path))
    _write_or_show(table.read(), args)


def _run_sql(spark: SparkSession, args: argparse.Namespace) -> None:
    for output in BOTH:
        root = _lake(args).path(output.folder)
        published.create_view(
            spark, output.folder, root, args.day, schema=output.schema
        )
    if args.statement:
        _write_or_show(spark.sql(args.statement), args)
    else:
        _write_or_show(published.preview(spark, TREND.folder, args.rows), args)


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    query = get_all_queries()[args.name]
    accepts_store = "store" in inspect.signature(query).parameters
    options = {"store": args.store} if accepts_store else {}
    _write_or_show(query(spark, args.data, **options), args)


def _build_option_group(*arguments: tuple[str, dict]) -> argparse.ArgumentParser:
    group = argparse.ArgumentParser(add_help=False)
    for flag, kwargs in arguments:
        group.add_argument(flag, **kwargs)
    return group


def _build_parser() -> argparse.ArgumentParser:
    date_kwargs = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
    lake = _build_option_group(
        ("--lake", {"required": True, "help": "the folder with raw/ and the outputs"}),
        ("--customer-root", {"help": "the folder with prod/, if not the lake"}),
    )
    day_help = (
        "may be repeated; without it, jobs take today in UTC and SQL takes all days"
    )
    days = _build_option_group(
        ("--day", {**date_kwargs, "action": "append", "help": day_help})
    )
    strict = _build_option_group(
        ("--strict", {"action": "store_true", "help": "fail a day with a bad line"})
    )
    limit_kwargs = {"type": Decimal, "default": DEFAULT_OFFER_LIMITS.max_bucket5_value}
    offer = _build_option_group(
        (
            "--times-quantity",
            {"action": "store_true", "help": "value offers at price x quantity"},
        ),
        (
            "--ignore-failed",
            {"action": "store_true", "help": "leave failed events out of offers"},
        ),
        (
            "--bucket-limit",
            {**limit_kwargs, "help": "the highest value that gets the lower offer"},
        ),
    )
    data = _build_option_group(
        ("--data", {"required": True, "help": "the folder of the Parquet tables"})
    )
    stream = _build_option_group(
        (
            "--state",
            {
                "required": True,
                "help": "the folder to keep state in and to resume from",
            },
        ),
        ("--every", {"help": "such as '5 minutes'; without it, catch up and stop"}),
    )
    result = _build_option_group(
        (
            "--output",
            {"help": "write the result to this new folder instead of showing it"},
        ),
        ("--format", {"choices": ["parquet", "csv", "json"], "default": "parquet"}),
        ("--rows", {"type": int, "default": 10, "help": "how many rows to show"}),
    )

    parser = argparse.ArgumentParser(prog="cartwake", description=__doc__)
    parser.add_argument("--master", help="a Spark master, when not run by spark-submit")
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")

    def add_command(
        name: str, handler: Command, help_text: str, *parents
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            name, help=help_text, description=help_text, parents=parents
        )
        command.set_defaults(run=handler)
        return command

    job_options = lake, days, strict
    command = add_command(
        "promotion", _run_promotion, "publish discount segments", *job_options, offer
    )
    command.set_defaults(also=[])
    add_command(
        "trend",
        partial(_publish_outputs, [TREND]),
        "publish enriched events",
        *job_options,
    )
    command = add_command(
        "daily",
        _run_promotion,
        "publish both from one reading of the files",
        *job_options,
        offer,
    )
    command.set_defaults(also=[TREND])
    command = add_command(
        "backfill", _run_backfill, "publish all days that the ledger lacks", lake, offer
    )
    command.add_argument("--first", default=date.min, **date_kwargs)
    command.add_argument("--last", default=date.max, **date_kwargs)
    add_command(
        "refresh",
        _run_refresh,
        "republish every day that gains raw files",
        lake,
        stream,
        offer,
    )
    add_command(
        "ingest",
        _run_ingest,
        "append new raw lines to a typed event table",
        lake,
        stream,
    )
    command = add_command(
        "live", _live, "keep a table up to date from a stream of events", stream, result
    )
    command.add_argument("table", choices=_STREAMING_TABLES)
    command.add_argument(
        "--events", required=True, help="the folder that Parquet events land in"
    )
    command.add_argument("--customers", help="the customer table, for region-orders")
    add_command(
        "land",
        _run_land,
        "deliver the event and customer tables to a lake as JSON",
        lake,
        data,
    )
    add_command(
        "upload",
        _run_upload,
        "deliver them in small batches with receipts",
        lake,
        data,
        result,
    )
    add_command(
        "audit",
        _run_audit,
        "account for every raw file; fails if no customer is readable",
        lake,
    )
    command = add_command(
        "insights", _run_insights, "report by region, day and error", lake, result
    )
    command.add_argument(
        "--state", help="the folder of the ingested tables, as for 'ingest'"
    )
    add_command(
        "restore",
        _run_restore,
        "write the archived raw files back to a lake",
        lake,
        data,
    )
    command = add_command(
        "merge", _merge, "upsert customers or deduplicate events, load by load", result
    )
    command.add_argument("table", choices=_MERGED_TABLES)
    command.add_argument(
        "--load", action="append", default=[], help="Parquet rows to merge"
    )
    command.add_argument("--into", required=True, help="the table's folder")
    command = add_command(
        "sql", _run_sql, "query the views promotional and analytics", lake, days, result
    )
    command.add_argument(
        "statement", nargs="?", help="without one, preview the analytics rows"
    )
    command = add_command(
        "query", _run_query, "run a named query on the tables", data, result
    )
    command.add_argument(
        "name", choices=get_all_queries(), metavar="name", help="see 'list'"
    )
    command.add_argument(
        "--store", help="the folder for models and side outputs that it keeps"
    )
    subparsers.add_parser("list", help="list the named queries")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in get_all_queries().items():
            print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("cartwake").setLevel(logging.INFO)
    spark = get_session(args.master)
    try:
        with temporary_steps(spark):
            return args.run(spark, args) or 0
    except (AnalysisException, MissingCustomersError, UnreadableInputError) as error:
        print(f"cartwake: {error}", file=sys.stderr)
        return 1
