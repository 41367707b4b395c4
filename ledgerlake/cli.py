"""Run the jobs from a shell or from ``spark-submit``."""

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date
from pathlib import Path

from ledgerlake.errors import LedgerLakeError
from ledgerlake.operators.deliveries import LoadScope
from ledgerlake.operators.versions import get_accounts_as_of
from ledgerlake.plans.bronze import load_bronze
from ledgerlake.plans.publish import publish_tables
from ledgerlake.plans.refresh import refresh_lake
from ledgerlake.plans.reports import audit_statements, summarize_audit, report_universe
from ledgerlake.plans.silver import ALL_STEPS, STEPS, Curation, list_quarterly_tables
from ledgerlake.plans.sql_access import query_curated
from ledgerlake.presets import (
    CURATED_LAYER,
    DATASETS,
    DEFAULT_OPTIONS,
    FIRST_YEAR,
    HISTORY_TABLE,
    LEGACY_OPTIONS,
)
from ledgerlake.session import build_session
from ledgerlake.sources.database import Database
from ledgerlake.sources.landing import read_landing
from ledgerlake.sources.tables import ParquetFolder, TableSource
from ledgerlake.sources.warehouse import Lake

logger = logging.getLogger(__name__)

Command = Callable[[Lake, argparse.Namespace], None]


def ingest(lake: Lake, args: argparse.Namespace) -> None:
    """Load landed files into the raw tables."""
    scope = LoadScope(args.dataset, args.start_year, args.end_year)
    load_bronze(read_landing(lake.spark, args.landing), lake, scope)


def curate(lake: Lake, args: argparse.Namespace) -> None:
    """Build the curated tables from the raw ones."""
    options = replace(
        LEGACY_OPTIONS if args.legacy else DEFAULT_OPTIONS, strict=args.strict
    )
    Curation(_get_raw_source(lake, args), lake.curated, options).run(
        args.step, args.onwards
    )


def quarters(lake: Lake, args: argparse.Namespace) -> None:
    """Consolidate the quarterly statements."""
    Curation(lake.raw, lake.curated).consolidate_quarters(
        list_quarterly_tables(lake.raw)
    )


def figures(lake: Lake, args: argparse.Namespace) -> None:
    """Store the wide table of headline figures."""
    Curation(lake.raw, lake.curated).store_figures()


def history(lake: Lake, args: argparse.Namespace) -> None:
    """Store the history of all accounts, or show from it what was known at a load time."""
    if args.at:
        get_accounts_as_of(lake.curated.read(HISTORY_TABLE), args.at).show(
            args.rows, truncate=False
        )
    else:
        Curation(_get_raw_source(lake, args), lake.curated).store_history()


def sql(lake: Lake, args: argparse.Namespace) -> None:
    """Run a SQL query on the curated tables."""
    query_curated(lake.curated, args.query).show(args.rows, truncate=False)


def universe(lake: Lake, args: argparse.Namespace) -> None:
    """Report how the registry narrows to the comparable companies."""
    report_universe(_get_raw_source(lake, args), lake.reports).show(truncate=False)


def audit(lake: Lake, args: argparse.Namespace) -> None:
    """Run the twenty checks on the curated statements."""
    summarize_audit(audit_statements(lake.curated, lake.reports)).show(truncate=False)


def refresh(lake: Lake, args: argparse.Namespace) -> None:
    """Ingest the registry and the annual statements, then curate and audit them."""
    checks = refresh_lake(read_landing(lake.spark, args.landing), lake)
    summarize_audit(checks).show(truncate=False)


def publish(lake: Lake, args: argparse.Namespace) -> None:
    """Replace the five curated tables in a database."""
    options = json.loads(args.options.read_text()) if args.options else {}
    target = Database(lake.spark, args.url, args.schema, options)
    publish_tables(lake.curated, target).show(truncate=False)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, and return 1 if it stopped on a missing input or an incomplete write."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("ledgerlake").setLevel(logging.INFO)
    try:
        args.command(Lake(build_session(), args.lake), args)
    except LedgerLakeError as error:
        logger.error("%s", error)
        return 1
    return 0


def _get_raw_source(lake: Lake, args: argparse.Namespace) -> TableSource:
    return ParquetFolder(lake.spark, args.raw) if args.raw else lake.raw


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ledgerlake", description=__doc__)
    commands = parser.add_subparsers(required=True)

    def add(command: Command) -> argparse.ArgumentParser:
        options = commands.add_parser(command.__name__, help=command.__doc__)
        options.add_argument(
            "--lake", required=True, help="root folder of the stored tables"
        )
        options.set_defaults(command=command)
        return options

    loading = add(ingest)
    loading.add_argument(
        "--dataset", nargs="+", type=str.lower, choices=DATASETS, default=DATASETS
    )
    loading.add_argument("--start-year", type=int, default=FIRST_YEAR)
    loading.add_argument("--end-year", type=int, default=date.today().year)

    curating = add(curate)
    curating.add_argument("--step", choices=[ALL_STEPS, *STEPS], default=ALL_STEPS)
    curating.add_argument(
        "--onwards", action="store_true", help="also run the later steps"
    )
    curating.add_argument(
        "--strict", action="store_true", help="fail on a bad date or amount"
    )
    curating.add_argument(
        "--legacy", action="store_true", help="use the older, lossy rules"
    )

    publishing = add(publish)
    publishing.add_argument("--url", required=True, help="JDBC URL of the database")
    publishing.add_argument("--schema", default=CURATED_LAYER)
    publishing.add_argument(
        "--options", type=Path, help="JSON file with user, password and so on"
    )

    recalling, querying = add(history), add(sql)
    recalling.add_argument("--at", help="a load time, such as '2024-06-30 23:59:59'")
    querying.add_argument("query", help="for example 'SELECT count(*) FROM n1_bp'")
    for options in (recalling, querying):
        options.add_argument(
            "--rows", type=int, default=50, help="how many rows to print"
        )

    for options in (loading, add(refresh)):
        options.add_argument(
            "--landing", required=True, help="folder that files are delivered to"
        )
    for options in (curating, recalling, add(universe)):
        options.add_argument(
            "--raw", help="read raw tables from NAME.parquet in this folder"
        )
    for command in (quarters, figures, audit):
        add(command)
    return parser
