"""The command line: one subcommand for each job that a team schedules."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from skyledger.plans import (
    bronze,
    compaction,
    corrections,
    incremental,
    refresh,
    serving,
    silver,
    star,
)
from skyledger.plans.airports import build_airport_dimension
from skyledger.quality import reconciliation, rules
from skyledger.queries import all_queries
from skyledger.session import build_session
from skyledger.sources.airports import read_airport_list
from skyledger.sources.flights import read_deliveries, stream_deliveries
from skyledger.sources.warehouse import Warehouse
from skyledger.streaming import departures, layers, monitors

_TABLES = {table.name: table for table in refresh.LAYERS}
_STREAMS = {
    "bronze": layers.ingest_bronze,
    "silver": layers.upsert_silver,
    "gold": partial(layers.upsert_silver, with_gold=True),
    "airline-kpis": monitors.track_airline_kpis,
    "quality": monitors.monitor_quality,
    "airport-windows": departures.track_airport_windows,
    "duty-sessions": departures.track_duty_sessions,
}


def _get_warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    return Warehouse(spark, args.warehouse, args.database)


def _read_airports(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if not args.airports:
        raise SystemExit("This job needs --airports")
    airports = build_airport_dimension(read_airport_list(spark, args.airports))
    if airports.isEmpty():
        raise SystemExit(f"There is no usable airport in {args.airports}")
    return airports


def _read_deliveries(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    deliveries = read_deliveries(spark, args.flights)
    if deliveries.isEmpty():
        raise SystemExit(f"There is no flight report in {args.flights}")
    return deliveries


def _instant(text: str) -> datetime:
    time = datetime.fromisoformat(text)
    return time if time.tzinfo else time.replace(tzinfo=timezone.utc)


def _show_all(report: DataFrame) -> None:
    report.show(report.count(), truncate=False)


def _update_gold_and_report(warehouse: Warehouse) -> None:
    """Let gold catch up with silver, then log and show the rule counts."""
    incremental.update_gold(warehouse)
    _show_all(refresh.log_run(warehouse))


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild bronze, silver and gold from the landed files."""
    # An empty input is almost surely a wrong path, and must not empty the tables.
    _read_deliveries(spark, args)
    _read_airports(spark, args)
    warehouse = _get_warehouse(spark, args)
    _show_all(refresh.refresh(warehouse, args.flights, args.airports, args.run_id))
    refresh.describe_layers(warehouse).show(truncate=False)


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the years of a landing tree that bronze lacks, or reload one year."""
    if args.year is None:
        bronze.load_pending_years(_get_warehouse(spark, args), args.flights)
    else:
        bronze.load_year(_get_warehouse(spark, args), args.flights, args.year)


def _rebuild(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild silver, or one flight year of it, from stored bronze; then update gold."""
    warehouse = _get_warehouse(spark, args)
    if args.year is None:
        silver.publish_silver(warehouse, _read_airports(spark, args))
    else:
        incremental.backfill_year(warehouse, _read_airports(spark, args), args.year)
    _update_gold_and_report(warehouse)


def _merge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add new deliveries to bronze, merge them into silver and update gold."""
    inputs = _read_deliveries(spark, args), _read_airports(spark, args)
    _show_all(
        refresh.ingest_deliveries(
            _get_warehouse(spark, args), *inputs, f"merge-{args.batch}"
        )
    )


def _withdraw(spark: SparkSession, args: argparse.Namespace) -> None:
    """Take a bad delivery out of all layers, restoring the reports that it had superseded."""
    warehouse = _get_warehouse(spark, args)
    delivery = corrections.Delivery(args.file, args.landed_at)
    corrections.withdraw(warehouse, delivery, _read_airports(spark, args))
    _update_gold_and_report(warehouse)


def _repair(spark: SparkSession, args: argparse.Namespace) -> None:
    """Repair near-miss dates and misspelt codes, replay them into silver and update gold."""
    warehouse = _get_warehouse(spark, args)
    corrections.replay_repairs(warehouse, _read_airports(spark, args))
    _update_gold_and_report(warehouse)


def _star(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load deliveries into the star schema of single flights."""
    star.load_star(
        _get_warehouse(spark, args),
        _read_deliveries(spark, args),
        _read_airports(spark, args),
    )


def _reenrich(spark: SparkSession, args: argparse.Namespace) -> None:
    """Apply a new airport list to silver and update gold."""
    warehouse = _get_warehouse(spark, args)
    incremental.reenrich_silver(warehouse, _read_airports(spark, args))
    _update_gold_and_report(warehouse)


def _check(spark: SparkSession, args: argparse.Namespace) -> None:
    """Quarantine rule-breaking rows, reconcile the layers and check the overall figures."""
    warehouse = _get_warehouse(spark, args)
    rules.quarantine(warehouse)
    _show_all(reconciliation.reconcile_layers(warehouse).orderBy("year_month"))
    rules.check_plausibility(warehouse.read(silver.SILVER)).show(truncate=False)


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rewrite a table's small files as few well-sized ones."""
    compaction.compact(
        _get_warehouse(spark, args), _TABLES[args.table], args.target_mb * 1024**2
    )


def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Deliver gold to a serving store and define the reporting views."""
    store = serving.ServingStore(spark, args.target, args.name)
    serving.publish_to_serving(_get_warehouse(spark, args), store)
    serving.describe_store(store).show(truncate=False)


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job over the files that land in a folder."""
    inputs = [stream_deliveries(spark, args.flights)]
    if args.job in ("silver", "gold"):
        inputs.append(_read_airports(spark, args))
    _STREAMS[args.job](
        _get_warehouse(spark, args), *inputs, every=args.every
    ).awaitTermination()


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run one query on a data folder, and show its first rows or write all of them."""
    result = all_queries()[args.name](spark, args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="skyledger", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")
    paths = {
        "warehouse": "folder of the stored tables",
        "flights": "Parquet file, folder or year=/month= tree of flight reports",
        "airports": "the airport list, as Parquet or multi-line JSON",
        "target": "folder of the serving store",
    }

    def command(run: Callable, *needed: str) -> argparse.ArgumentParser:
        sub = commands.add_parser(
            run.__name__[1:], help=run.__doc__, description=run.__doc__
        )
        sub.set_defaults(run=run)
        for name in needed:
            sub.add_argument(f"--{name}", required=True, help=paths[name])
        if "warehouse" in needed:
            sub.add_argument(
                "--database", help="catalog database to register the tables in"
            )
        return sub

    sub = command(_refresh, "warehouse", "flights", "airports")
    sub.add_argument(
        "--run-id", help="a restart with the same id skips finished tables"
    )
    sub = command(_load, "warehouse", "flights")
    sub.add_argument("--year", type=int, help="the landing year to load again")
    sub = command(_rebuild, "warehouse", "airports")
    sub.add_argument("--year", type=int, help="the only flight year to rebuild")
    sub = command(_merge, "warehouse", "flights", "airports")
    sub.add_argument(
        "--batch", required=True, help="names these deliveries; reuse it to retry"
    )
    sub = command(_withdraw, "warehouse", "airports")
    sub.add_argument(
        "--file", required=True, help="the delivery's source_file in bronze"
    )
    sub.add_argument(
        "--landed-at", required=True, type=_instant, help="its ingestion_time, in UTC"
    )
    command(_repair, "warehouse", "airports")
    command(_star, "warehouse", "flights", "airports")
    command(_reenrich, "warehouse", "airports")
    command(_check, "warehouse")
    sub = command(_compact, "warehouse")
    sub.add_argument("table", choices=_TABLES)
    sub.add_argument(
        "--target-mb", type=int, default=compaction.TARGET_FILE_BYTES // 1024**2
    )
    sub = command(_export, "warehouse", "target")
    sub.add_argument(
        "--name", default="serving", help="prefix of the three serving databases"
    )
    sub = command(_stream, "warehouse", "flights")
    sub.add_argument("job", choices=_STREAMS)
    sub.add_argument(
        "--airports", help=f"{paths['airports']}; for the silver and gold jobs"
    )
    sub.add_argument(
        "--every", help="keep running at this interval, such as '5 minutes'"
    )
    queries = command(_query).add_subparsers(dest="name", required=True, metavar="name")
    for name, function in all_queries().items():
        summary = function.__doc__.partition("\n")[0]
        sub = queries.add_parser(name, help=summary, description=function.__doc__)
        sub.add_argument(
            "--data", required=True, help="folder that holds the input tables"
        )
        sub.add_argument("--output", help="a new folder for the result, as Parquet")
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the command in ``argv``, by default that of the process."""
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    args = _build_parser().parse_args(argv)
    args.run(spark or build_session(), args)
