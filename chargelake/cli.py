"""The command line: make extracts, load the warehouse, check it, and query it."""

import argparse
import logging
from collections.abc import Sequence
from datetime import date, datetime, timedelta, timezone

from chargelake.plans.extraction import write_extracts
from chargelake.plans.feeds import get_feeds, publish_feeds
from chargelake.plans.ingest import quarantine_unsound
from chargelake.plans.medallion import (
    SUBJECT_TABLES,
    TABLE_KEYS,
    backfill_stations,
    run_medallion,
)
from chargelake.plans.reruns import scope_changes
from chargelake.quality.audits import audit_layers
from chargelake.quality.gold import check_stored_gold, find_failing_keys
from chargelake.quality.inspection import LAYER_TABLES, describe_tables, preview_tables
from chargelake.session import build_session
from chargelake.sources.extracts import Extracts
from chargelake.sources.responses import read_landed_responses
from chargelake.sources.warehouse import Warehouse


def _cmd_extract(warehouse: Warehouse, args: argparse.Namespace) -> None:
    responses = read_landed_responses(warehouse.spark, args.landing)
    quarantine_unsound(warehouse, responses, strict=not args.lenient)
    label_fields = {name: (key, label) for name, key, label in args.label_fields}
    print(*write_extracts(responses, args.source, label_fields), sep="\n")


def _cmd_load(warehouse: Warehouse, args: argparse.Namespace) -> None:
    reports = run_medallion(
        args.source,
        warehouse,
        args.run_date,
        change_feed=args.change_feed,
        look_back=timedelta(days=args.look_back_days),
        subjects=args.subjects,
        run_time=datetime.now(timezone.utc),
    )
    print(*reports, sep="\n")


def _cmd_backfill(warehouse: Warehouse, args: argparse.Namespace) -> None:
    previous, source = (
        Extracts(warehouse.spark, path) for path in (args.earlier, args.source)
    )
    reports = backfill_stations(
        source,
        warehouse,
        scope_changes(previous, source).where("scope_change = 'entered'"),
        args.run_date,
        change_feed=args.change_feed,
        run_time=datetime.now(timezone.utc),
    )
    print(*reports, sep="\n")


def _cmd_feeds(warehouse: Warehouse, args: argparse.Namespace) -> None:
    print(*publish_feeds(warehouse, args.run_date, args.only), sep="\n")


def _cmd_audit(warehouse: Warehouse, args: argparse.Namespace) -> None:
    audit_layers(warehouse, TABLE_KEYS).show(args.rows, truncate=False)


def _cmd_check(warehouse: Warehouse, args: argparse.Namespace) -> None:
    results = check_stored_gold(warehouse).orderBy("check_name", "group_value")
    results.show(args.rows, truncate=False)


def _cmd_offenders(warehouse: Warehouse, args: argparse.Namespace) -> None:
    find_failing_keys(warehouse).orderBy("check_name", "row_key").show(
        args.rows, truncate=False
    )


def _cmd_preview(warehouse: Warehouse, args: argparse.Namespace) -> None:
    preview_tables(warehouse, [args.table], args.rows).show(args.rows, truncate=False)


def _cmd_describe(warehouse: Warehouse, args: argparse.Namespace) -> None:
    describe_tables(warehouse, [args.table]).show(args.rows, truncate=False)


def _cmd_sql(warehouse: Warehouse, args: argparse.Namespace) -> None:
    warehouse.attach()
    warehouse.spark.sql(args.statement).show(args.rows, truncate=False)


def _cmd_drop(warehouse: Warehouse, args: argparse.Namespace) -> None:
    if not warehouse.exists(args.table):
        raise SystemExit(f"{args.table} is not stored")
    warehouse.drop(args.table)


def _cmd_superseded(warehouse: Warehouse, _args: argparse.Namespace) -> None:
    for path in warehouse.superseded():
        print(path)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="chargelake", description=__doc__)
    parser.add_argument(
        "--warehouse", required=True, help="the folder that holds the tables"
    )
    parser.add_argument(
        "--format", default="parquet", help="the storage format of new tables"
    )
    parser.add_argument(
        "--bronze-prefix", default="sf_", help="put before bronze tables' names"
    )
    parser.add_argument(
        "--database",
        nargs=2,
        action="append",
        default=[],
        metavar=("LAYER", "NAME"),
        help="the database of a layer, if it is not named after it",
    )
    parser.add_argument(
        "--rows", type=int, default=100, help="how many result rows to print"
    )
    commands = parser.add_subparsers(required=True)

    extract = commands.add_parser(
        "extract", help="turn landed API responses into extracts"
    )
    extract.add_argument("landing", help="the folder of responses, as JSON lines")
    extract.add_argument("source", help="a new folder for the extracts")
    extract.add_argument(
        "--lenient", action="store_true", help="go on despite failed responses"
    )
    extract.add_argument(
        "--label-fields",
        nargs=3,
        action="append",
        default=[],
        metavar=("OBJECT", "KEY", "NAME"),
        help="the fields of an id-to-name object that does not use Id and Name",
    )
    extract.set_defaults(run=_cmd_extract)

    load = commands.add_parser(
        "load", help="bring all layers up to date with the source"
    )
    backfill = commands.add_parser(
        "backfill", help="load the older cases of stations new in scope"
    )
    today = datetime.now(timezone.utc).date()
    for command in (load, backfill):
        command.add_argument("source", help="the folder that holds the extracts")
        command.add_argument(
            "--run-date", type=date.fromisoformat, default=today, help="or else today"
        )
        command.add_argument(
            "--change-feed", action="store_true", help="also read case_changes"
        )
    load.add_argument(
        "--look-back-days", type=int, default=0, help="reread this far behind the mark"
    )
    load.add_argument(
        "--subjects", nargs="+", choices=SUBJECT_TABLES, default=list(SUBJECT_TABLES)
    )
    load.set_defaults(run=_cmd_load)
    backfill.add_argument(
        "earlier", help="the extracts from before the stations entered the scope"
    )
    backfill.set_defaults(run=_cmd_backfill)

    feeds = commands.add_parser("feeds", help="rebuild the dashboard feeds from gold")
    feeds.add_argument(
        "--run-date", type=date.fromisoformat, default=today, help="default: today"
    )
    feeds.add_argument("--only", nargs="+", choices=get_feeds(today), default=[])
    feeds.set_defaults(run=_cmd_feeds)

    commands.add_parser("audit", help="count every table in every layer").set_defaults(
        run=_cmd_audit
    )
    commands.add_parser("check", help="run the checks on the gold tables").set_defaults(
        run=_cmd_check
    )
    commands.add_parser("offenders", help="list the keys that fail").set_defaults(
        run=_cmd_offenders
    )

    preview = commands.add_parser(
        "preview", help="show a table's rows with the smallest keys"
    )
    describe = commands.add_parser(
        "describe", help="list a table's columns, types and nulls"
    )
    for command, handler in ((preview, _cmd_preview), (describe, _cmd_describe)):
        command.add_argument("table", choices=LAYER_TABLES, metavar="table")
        command.set_defaults(run=handler)

    sql = commands.add_parser(
        "sql", help="run Spark SQL over tables such as gold.eventos"
    )
    sql.add_argument("statement")
    sql.set_defaults(run=_cmd_sql)

    drop = commands.add_parser(
        "drop", help="make a table absent, so the next load rebuilds it"
    )
    drop.add_argument("table", help="such as bronze.eventos; its files stay")
    drop.set_defaults(run=_cmd_drop)

    superseded = commands.add_parser(
        "superseded", help="list the folders that may be expired"
    )
    superseded.set_defaults(run=_cmd_superseded)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. Exceptions propagate, so failures exit with a non-zero status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    warehouse = Warehouse(
        build_session(),
        args.warehouse,
        databases=dict(args.database),
        bronze_prefix=args.bronze_prefix,
        table_format=args.format,
    )
    args.run(warehouse, args)
