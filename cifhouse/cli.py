"""Load mmCIF structure files into typed Parquet tables, and keep those current."""

from __future__ import annotations

import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from cifhouse.analytics.timings import mean_by_stage
from cifhouse.operators import worklist
from cifhouse.plans import listings, worklists
from cifhouse.plans.deploy import deploy
from cifhouse.plans.publish import publish_current
from cifhouse.plans.refresh import (
    RefreshAborted,
    RefreshOptions,
    download_and_refresh,
    refresh,
    refresh_from_fetches,
)
from cifhouse.quality.stored import audit
from cifhouse.queries.index import all_queries
from cifhouse.runtime.session import create_session
from cifhouse.sources.dataset import SCHEMAS
from cifhouse.sources.id_file import read_id_file
from cifhouse.sources.remote import DEFAULT_CONNECTIONS, Downloads, mirror_entries
from cifhouse.sources.tree import read_tree
from cifhouse.spec import DEFAULT_SPEC, Spec, SpecError
from cifhouse.streaming.feeds import Schedule, watch_folder
from cifhouse.streaming.loads import load_fetches, serve_requests
from cifhouse.warehouse import DEFAULT_BUCKETS, NoSuchTableError, Warehouse
from cifhouse.warehouse.schemas import (
    CHANGE_LOG,
    REGISTRY,
    STAGE_TIMINGS,
    WORKLIST,
    read_existing_parquet,
)

SHOWN_ROWS = 50


class UsageError(ValueError):
    """A command's arguments do not fit together."""


class DownloadsFailed(RuntimeError):
    def __init__(self, downloads: Downloads):
        super().__init__(f"{downloads.failed} downloads failed")
        self.offenders = downloads.failures


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = create_session()
    try:
        result, exit_code = args.run(spark, args), 0
    except (RefreshAborted, DownloadsFailed) as aborted:
        print(aborted, file=sys.stderr)
        result, exit_code = aborted.offenders, 1
    except (
        UsageError,
        SpecError,
        NoSuchTableError,
        FileNotFoundError,
        FileExistsError,
    ) as mistake:
        print(mistake, file=sys.stderr)
        return 2
    if result is not None and args.output:
        result.write.parquet(args.output)
    elif result is not None:
        result.show(SHOWN_ROWS, truncate=80)
    return exit_code


def _deploy(spark: SparkSession, args: Namespace) -> None:
    """Create the worklist, the registry and the bronze tables."""
    print(
        *deploy(Warehouse(spark, args.warehouse, args.buckets), args.spec, args.reset),
        sep="\n",
    )


def _adopt(spark: SparkSession, args: Namespace) -> None:
    """Copy existing Parquet data in as tables."""
    paths = dict(table.split("=", 1) for table in args.tables)
    sources = {
        name: read_existing_parquet(spark, name, path) for name, path in paths.items()
    }
    Warehouse(spark, args.warehouse, args.buckets).adopt(sources)


def _seed(spark: SparkSession, args: Namespace) -> DataFrame:
    """Replace the stored worklist."""
    if not (args.ids or args.forced_ids or args.id_file):
        raise UsageError("Give --ids, --forced-ids or --id-file")
    requests = [(entry, False) for entry in args.ids] + [
        (entry, True) for entry in args.forced_ids
    ]
    rows = spark.createDataFrame(requests, SCHEMAS[WORKLIST])
    if args.id_file:
        rows = rows.unionByName(read_id_file(spark, args.id_file))
    return worklists.replace_worklist(Warehouse(spark, args.warehouse), rows)


def _drift(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compare a whole archive with the registry, and seed the worklist with what is out of date."""
    files = (
        read_tree(spark, args.archive)
        if args.archive
        else spark.read.parquet(args.archive_table)
    )
    return worklists.seed_from_drift(Warehouse(spark, args.warehouse), files)


def _fetch(spark: SparkSession, args: Namespace) -> None:
    """Download the worklist's files into a mirror. If any fail, list them and exit with 1."""
    entries = worklist.entries(Warehouse(spark, args.warehouse).read(WORKLIST)).select(
        "experiment_id"
    )
    downloads = mirror_entries(entries, args.remote, args.mirror, args.connections)
    if downloads.failed:
        raise DownloadsFailed(downloads)


def _refresh(spark: SparkSession, args: Namespace) -> DataFrame:
    """Reload the new, changed and forced entries. Given a remote archive, download them first."""
    if args.remote and not args.archive:
        raise UsageError("--remote needs --archive, the mirror to download into")
    warehouse = Warehouse(spark, args.warehouse)
    options = RefreshOptions(
        spec=args.spec,
        run_ts=args.run_ts,
        limit=args.limit,
        abort_on_fault=args.abort_on_fault,
        strict_casts=args.strict_casts,
        record_timings=True,
    )
    if args.fetches:
        outcomes = refresh_from_fetches(
            warehouse, spark.read.parquet(args.fetches), options
        )
    else:
        requested = (
            spark.read.parquet(args.worklist)
            if args.worklist
            else warehouse.read(WORKLIST)
        )
        if args.batch:
            number, size = args.batch
            requested = worklist.assign_batches(
                worklist.entries(requested), size
            ).filter(f"batch_no = {number}")
        if args.remote:
            outcomes = download_and_refresh(
                warehouse,
                requested,
                args.remote,
                args.archive,
                options,
                args.connections,
            )
        else:
            outcomes = refresh(
                warehouse, requested, _resolve_archive(spark, args), options
            )
    return outcomes.groupBy("status").count()


def _backfill(spark: SparkSession, args: Namespace) -> DataFrame:
    """Add a grown spec's columns, and fill them by reloading every registered entry."""
    warehouse = Warehouse(spark, args.warehouse)
    outcomes = worklists.backfill(
        warehouse, _resolve_archive(spark, args), RefreshOptions(spec=args.spec)
    )
    return outcomes.groupBy("status").count()


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Load what arrives in a folder: fetched texts or, given an archive, worklist rows."""
    warehouse = Warehouse(spark, args.warehouse)
    schedule = Schedule(args.progress, args.interval)
    if args.archive or args.archive_table:
        requests = watch_folder(
            spark, args.inbox, SCHEMAS[WORKLIST], args.files_per_batch
        )
        options = RefreshOptions(spec=args.spec)
        serve_requests(
            requests, warehouse, _resolve_archive(spark, args), schedule, options
        ).awaitTermination()
    else:
        fetches = watch_folder(
            spark, args.inbox, SCHEMAS["fetched_files"], args.files_per_batch
        )
        load_fetches(fetches, warehouse, schedule, args.spec).awaitTermination()


def _sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a SQL query over the warehouse's tables; without one, describe them."""
    warehouse = _open_deployed_warehouse(spark, args)
    warehouse.register_views()
    return (
        spark.sql(args.statement)
        if args.statement
        else listings.describe_columns(warehouse)
    )


def _export(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write every table out as plain Parquet."""
    warehouse = _open_deployed_warehouse(spark, args)
    return listings.summarize_tables(
        listings.export(warehouse, warehouse.tables(), args.target)
    )


def _audit(spark: SparkSession, args: Namespace) -> DataFrame:
    """List what stopped or doubled runs left behind."""
    warehouse = _open_deployed_warehouse(spark, args)
    tables = warehouse.tables()
    registry = warehouse.read(REGISTRY)
    change_log = (
        warehouse.read(CHANGE_LOG) if CHANGE_LOG in tables else registry.limit(0)
    )
    return audit(
        registry,
        change_log,
        warehouse.read_all(name for name in tables if tables[name].is_bronze),
    )


def _timings(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show the mean duration of each stage over all refreshes."""
    return mean_by_stage(Warehouse(spark, args.warehouse).read(STAGE_TIMINGS))


def _publish(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write the current entries' rows, without doubles, to another warehouse, and all other rows beside them."""
    warehouse = _open_deployed_warehouse(spark, args)
    tables = warehouse.tables()
    target = Warehouse(
        spark, args.target, max(table.buckets or 0 for table in tables.values())
    )
    if REGISTRY in target.tables():
        raise UsageError(
            f"{target.location} is a warehouse that is loaded into, and publishing would replace its rows"
        )
    bronze = warehouse.read_all(name for name in tables if tables[name].is_bronze)
    publish_current(warehouse.read(REGISTRY), bronze, target)
    return listings.summarize_tables(target.read_all(target.tables()))


def _rebucket(spark: SparkSession, args: Namespace) -> None:
    """Rewrite tables with another number of buckets."""
    warehouse = _open_deployed_warehouse(spark, args)
    warehouse.rebucket(args.buckets, *(args.tables or warehouse.tables()))


def _query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a ready-made query on a dataset: a folder of <table>.parquet, such as an export."""
    return all_queries()[args.name](spark, args.dataset)


def _open_deployed_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    warehouse = Warehouse(spark, args.warehouse)
    if not warehouse.tables():
        raise FileNotFoundError(f"There is no warehouse at {warehouse.location}")
    return warehouse


def _resolve_archive(spark: SparkSession, args: Namespace) -> DataFrame | str:
    return args.archive or spark.read.parquet(args.archive_table)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="cifhouse", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        run: Callable, warehouse: bool = True, spec: bool = False
    ) -> ArgumentParser:
        added = commands.add_parser(
            run.__name__.lstrip("_"), help=run.__doc__, description=run.__doc__
        )
        added.set_defaults(run=run)
        if warehouse:
            added.add_argument("warehouse", help="the warehouse's folder")
        if spec:
            hint = "a JSON file of {table: {tag: SQL type}}"
            added.add_argument(
                "--spec", type=Spec.from_json_file, default=DEFAULT_SPEC, help=hint
            )
        added.add_argument(
            "--output",
            help="write the whole result to this new folder instead of showing it",
        )
        return added

    def archive_choice(added: ArgumentParser, required: bool = True):
        choice = added.add_mutually_exclusive_group(required=required)
        choice.add_argument(
            "--archive", help="the root of a folder tree of gzipped files"
        )
        choice.add_argument(
            "--archive-table", help="Parquet with file_path and file_bytes"
        )
        return choice

    def download_options(added: ArgumentParser, required: bool) -> None:
        added.add_argument(
            "--remote", required=required, help="the URL of the remote archive's root"
        )
        added.add_argument("--connections", type=int, default=DEFAULT_CONNECTIONS)

    create = command(_deploy, spec=True)
    adopt = command(_adopt)
    create.add_argument(
        "--reset", action="store_true", help="drop all tables with their rows first"
    )
    adopt.add_argument("tables", nargs="+", metavar="TABLE=PATH")
    for added in create, adopt:
        added.add_argument(
            "--buckets",
            type=int,
            help=f"for new tables; {DEFAULT_BUCKETS} in a new warehouse",
        )

    seed = command(_seed)
    seed.add_argument(
        "--ids", nargs="+", default=[], help="ids to load if they are new or changed"
    )
    seed.add_argument(
        "--forced-ids", nargs="+", default=[], help="ids to load in any case"
    )
    seed.add_argument("--id-file", help="a text file of ids, all of which are forced")

    archive_choice(command(_drift))

    fetch = command(_fetch)
    download_options(fetch, required=True)
    fetch.add_argument("--mirror", required=True, help="the root of the local archive")

    run = command(_refresh, spec=True)
    archive_choice(run).add_argument(
        "--fetches", help="Parquet of fetched texts, used without a worklist"
    )
    download_options(run, required=False)
    run.add_argument("--worklist", help="Parquet to use instead of the stored worklist")
    run.add_argument(
        "--run-ts",
        type=datetime.fromisoformat,
        help="the load time, in UTC; defaults to now",
    )
    run.add_argument("--limit", type=int, help="take on at most this many entries")
    run.add_argument(
        "--batch",
        type=int,
        nargs=2,
        metavar=("N", "SIZE"),
        help="take on the worklist's Nth batch",
    )
    run.add_argument(
        "--abort-on-fault", action="store_true", help="fail on any faulty entry"
    )
    run.add_argument(
        "--strict-casts",
        action="store_true",
        help="fail on any value that does not convert",
    )

    archive_choice(command(_backfill, spec=True))

    stream = command(_stream, spec=True)
    archive_choice(stream, required=False)
    stream.add_argument(
        "--inbox", required=True, help="the folder in which Parquet files arrive"
    )
    stream.add_argument(
        "--progress",
        required=True,
        help="the folder in which the stream keeps its progress",
    )
    stream.add_argument(
        "--interval", help="such as '5 minutes'; without it, end when the inbox is done"
    )
    stream.add_argument("--files-per-batch", type=int, default=1000)

    command(_sql).add_argument("statement", nargs="?")
    command(_export).add_argument("target", help="a folder that holds no export yet")
    command(_audit)
    command(_timings)
    command(_publish).add_argument("target", help="the folder of the published tables")

    rebucket = command(_rebucket)
    rebucket.add_argument("buckets", type=int)
    rebucket.add_argument("tables", nargs="*")

    query = command(_query, warehouse=False)
    query.add_argument(
        "name", choices=sorted(all_queries()), metavar="name", help="one of %(choices)s"
    )
    query.add_argument("dataset")
    return parser
