"""The command line: `python -m jobloom COMMAND ...`."""

from __future__ import annotations

import argparse
import logging
import os
from collections.abc import Sequence
from dataclasses import replace
from datetime import date, datetime, time, timezone

from pyspark.sql import DataFrame, SparkSession

from jobloom.functions.boards import BOARD_PARSERS
from jobloom.ids import DEFAULT_ID_FORMAT, JobIdFormat
from jobloom.plans import upkeep
from jobloom.plans.etl import Etl, vet_snapshots
from jobloom.plans.scrape import Search
from jobloom.plans.stages import STAGES, run_stages
from jobloom.plans.workspace import Workspace
from jobloom.queries.catalog import get_all_queries
from jobloom.rules import DEFAULT_RULES, RuleBook
from jobloom.schemas import JOBS
from jobloom.session import start_session
from jobloom.sources.envelopes import parse_envelopes, postings_of
from jobloom.sources.files import read_files
from jobloom.sources.snapshots import SnapshotFiles
from jobloom.sources.tables import BYTES_PER_BATCH, DataFolder
from jobloom.streaming.ingest import start_folder_ingest
from jobloom.warehouse.bucketed import BucketedWarehouse
from jobloom.warehouse.jdbc import JdbcWarehouse
from jobloom.warehouse.loading import Run
from jobloom.warehouse.parquet import ParquetWarehouse
from jobloom.warehouse.views import publish_to_catalog, materialize_views, run_sql

# Credentials come from the environment, where other users of the machine cannot read them.
CREDENTIAL_ENV_VARS = {"user": "JOBLOOM_DB_USER", "password": "JOBLOOM_DB_PASSWORD"}

Results = dict[str, DataFrame]


def _build_etl(
    spark: SparkSession, options: argparse.Namespace, may_be_new: bool = True
) -> Etl:
    workspace = Workspace(options.workspace)
    if options.jdbc_url:
        login = {
            key: os.environ[name]
            for key, name in CREDENTIAL_ENV_VARS.items()
            if name in os.environ
        }
        warehouse = JdbcWarehouse(spark, options.jdbc_url, workspace.journal, login)
    elif options.database:
        warehouse = BucketedWarehouse(
            spark, options.database, workspace.warehouse, options.buckets
        )
    else:
        warehouse = ParquetWarehouse(spark, workspace.warehouse)
    warehouse.finish_replacements()
    if not may_be_new and not warehouse.exists(JOBS):
        raise FileNotFoundError(
            f"there is no warehouse for workspace {options.workspace}"
        )
    warehouse.set_up()
    rules = (
        RuleBook.from_table(spark.read.parquet(options.rules))
        if options.rules
        else DEFAULT_RULES
    )
    return Etl(
        warehouse,
        workspace,
        rules,
        JobIdFormat(options.id_digits) if options.id_digits else None,
    )


def _create_run(options: argparse.Namespace) -> Run:
    return (
        replace(Run.starting(), run_id=options.run_id)
        if options.run_id
        else Run.starting()
    )


def run(spark: SparkSession, options: argparse.Namespace) -> Results:
    """Run the scrape, etl or analyze stage, or all three."""
    pages = DataFolder(spark, options.pages) if options.pages else None
    etl = _build_etl(spark, options, may_be_new=options.stage != "analyze")
    search = Search(options.source, options.query, options.location, options.max_pages)
    return run_stages(
        options.stage, etl, _create_run(options), pages, search, options.raw_file
    )


def load_json(spark: SparkSession, options: argparse.Namespace) -> Results:
    """Clean and load the named raw files, each as a run of its own."""
    return {
        "runs": _build_etl(spark, options).load_each_file(
            read_files(spark, *options.paths), _create_run(options)
        )
    }


def load_csv(spark: SparkSession, options: argparse.Namespace) -> Results:
    """Load cleaned CSV snapshots without cleaning them again."""
    return {
        "runs": _build_etl(spark, options).load_snapshots(
            SnapshotFiles.read(spark, *options.paths), _create_run(options)
        )
    }


def vet_csv(spark: SparkSession, options: argparse.Namespace) -> Results:
    """Check CSV snapshots from other collectors, and gather the usable records in one snapshot."""
    etl = _build_etl(spark, options)
    ids = etl.ids or etl.warehouse.id_format() or DEFAULT_ID_FORMAT
    return {
        "files": vet_snapshots(
            SnapshotFiles.read(spark, *options.paths),
            etl.workspace,
            _create_run(options),
            ids,
        )
    }


def ingest(spark: SparkSession, options: argparse.Namespace) -> Results:
    """Load the raw files that have arrived since the last ingest."""
    start_folder_ingest(
        _build_etl(spark, options), options.every, bytes_per_batch=options.batch_bytes
    ).awaitTermination()
    return {}


def retag(spark: SparkSession, options: argparse.Namespace) -> Results:
    """Tag the stored jobs again after the skill rules have changed."""
    etl = _build_etl(spark, options, may_be_new=False)
    return {
        "changes": upkeep.retag_jobs(
            etl.warehouse, etl.warehouse.read(JOBS), etl.rules, _create_run(options).at
        )
    }


def check(spark: SparkSession, options: argparse.Namespace) -> Results:
    """Audit the warehouse against its constraints."""
    return {
        "violations": upkeep.check_constraints(
            _build_etl(spark, options, may_be_new=False).warehouse
        )
    }


def compact(spark: SparkSession, options: argparse.Namespace) -> Results:
    """Merge the small files that many loads leave in the warehouse."""
    upkeep.compact(_build_etl(spark, options, may_be_new=False).warehouse)
    return {}


def migrate_ids(spark: SparkSession, options: argparse.Namespace) -> Results:
    """Give the stored jobs ids of another length, which later loads then use."""
    etl = _build_etl(spark, options, may_be_new=False)
    mapping = upkeep.migrate_job_ids(
        etl.warehouse, JobIdFormat(options.digits), etl.workspace, _create_run(options)
    )
    return {"jobs": mapping.groupBy("status").count()}


def archive(spark: SparkSession, options: argparse.Namespace) -> Results:
    """Move the jobs that no raw file has shown since a day to the workspace's archive."""
    etl = _build_etl(spark, options, may_be_new=False)
    postings = postings_of(
        parse_envelopes(read_files(spark, etl.workspace.raw, with_empty=False))
    )
    cutoff = datetime.combine(options.day, time(), timezone.utc)
    dated = upkeep.archive_old_jobs(
        etl.warehouse, ParquetWarehouse(spark, etl.workspace.archive), postings, cutoff
    )
    return {"archived": dated.filter(dated.last_seen < cutoff)}


def publish(spark: SparkSession, options: argparse.Namespace) -> Results:
    """Publish the five views for dashboards: live in a catalog, or else stored as tables of the warehouse."""
    warehouse = _build_etl(spark, options, may_be_new=False).warehouse
    if not options.to_catalog:
        return materialize_views(warehouse)
    return {
        name: spark.table(f"{options.to_catalog}.{name}")
        for name in publish_to_catalog(warehouse, options.to_catalog)
    }


def sql(spark: SparkSession, options: argparse.Namespace) -> Results:
    """Answer SQL over the warehouse's tables and views."""
    warehouse = _build_etl(spark, options, may_be_new=False).warehouse
    return {"answer": run_sql(warehouse, options.statement, dict(options.param))}


def query(spark: SparkSession, options: argparse.Namespace) -> Results:
    """Run a ready-made query on a folder of Parquet tables."""
    return {options.name: get_all_queries()[options.name](spark, options.data_dir)}


def _build_parser() -> argparse.ArgumentParser:
    output = argparse.ArgumentParser(add_help=False)
    output.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="rows of each result to print",
    )
    output.add_argument(
        "--output", metavar="FOLDER", help="write whole results here as Parquet instead"
    )

    place = argparse.ArgumentParser(add_help=False, parents=[output])
    place.add_argument(
        "--workspace",
        required=True,
        help="shared folder for raw files, warehouse and reports",
    )
    storage = place.add_mutually_exclusive_group()
    storage.add_argument(
        "--jdbc-url", help="keep the warehouse in this relational database"
    )
    storage.add_argument(
        "--database",
        help="keep the warehouse as bucketed tables of this catalog database",
    )
    place.add_argument(
        "--buckets", type=int, default=256, help="buckets of those tables"
    )
    place.add_argument(
        "--id-digits",
        type=int,
        help="length of a new warehouse's job ids; it remembers this",
    )
    place.add_argument(
        "--rules", help="Parquet table of matching rules to use instead of the defaults"
    )
    place.add_argument(
        "--run-id",
        help="name of the load; repeat it to finish one that was interrupted",
    )

    parser = argparse.ArgumentParser(
        prog="jobloom", description="Job-posting analytics on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        action, shared: argparse.ArgumentParser = place
    ) -> argparse.ArgumentParser:
        added = commands.add_parser(
            action.__name__.replace("_", "-"), parents=[shared], help=action.__doc__
        )
        added.set_defaults(action=action)
        return added

    stages = command(run)
    stages.add_argument("--stage", choices=["all", *STAGES], default="all")
    stages.add_argument(
        "--pages", help="folder with the result_pages and detail_pages tables"
    )
    stages.add_argument(
        "--source", choices=BOARD_PARSERS, help="scrape only this board's pages"
    )
    stages.add_argument("--query", help="scrape only searches for this role")
    stages.add_argument("--location", help="scrape only searches in this place")
    stages.add_argument(
        "--max-pages", type=int, help="scrape only this many result pages of each run"
    )
    stages.add_argument(
        "--raw-file", help="have the etl stage load this file instead of the raw folder"
    )
    command(load_json).add_argument("paths", nargs="+")
    command(load_csv).add_argument("paths", nargs="+")
    command(vet_csv).add_argument("paths", nargs="+")
    arrivals = command(ingest)
    arrivals.add_argument(
        "--every", help="keep running and look this often, such as '5 minutes'"
    )
    arrivals.add_argument(
        "--batch-bytes",
        type=int,
        default=BYTES_PER_BATCH,
        help="load a backlog in runs of this size",
    )
    command(retag)
    command(check)
    command(compact)
    command(migrate_ids).add_argument("digits", type=int)
    command(archive).add_argument("day", type=date.fromisoformat)
    command(publish).add_argument(
        "--to-catalog",
        metavar="DATABASE",
        help="define live views in this catalog database",
    )
    statement = command(sql)
    statement.add_argument("statement")
    statement.add_argument(
        "--param", nargs=2, action="append", default=[], metavar=("NAME", "VALUE")
    )
    ready_made = command(query, output)
    ready_made.add_argument("name", choices=get_all_queries(), metavar="NAME")
    ready_made.add_argument("data_dir")
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("jobloom").setLevel(logging.INFO)
    for name, rows in options.action(
        SparkSession.getActiveSession() or start_session(), options
    ).items():
        if options.output:
            rows.write.parquet(f"{options.output}/{name}.parquet")
        else:
            print(name)
            rows.show(options.show, truncate=60)
