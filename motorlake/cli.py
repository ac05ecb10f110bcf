"""Command-line interface. Prints job results as JSON and exits with 1 on a ``LakeError``."""

import argparse
import json
import logging
from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from motorlake.errors import IntakeError, LakeError
from motorlake.lake.bronze import get_latest_history_month, read_history_snapshot
from motorlake.lake.catalog import open_catalog
from motorlake.lake.gold import read_star, require_current_star
from motorlake.lake.layout import LAYERS, Lake
from motorlake.plans.append import append_months
from motorlake.plans.bootstrap import bootstrap, bootstrap_from_release
from motorlake.plans.corrections import correct_month, reprocess_lake
from motorlake.plans.incremental import run_incremental, update_lake
from motorlake.plans.loads import reprocess_months
from motorlake.queries import discover_queries
from motorlake.reports.export import refresh_report_model
from motorlake.session import build_session
from motorlake.sources import tables
from motorlake.sources.inflation import write_inflation
from motorlake.streaming.ingest import ingest_new_files

_log = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command (``run`` by default) and return the exit code."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    for option_name in _REQUIRED_OPTIONS.get(options.command, ["lake"]):
        if not getattr(options, option_name):
            parser.error(f"this command needs --{option_name}")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("motorlake").setLevel(logging.INFO)
    try:
        options.command(
            Lake(spark or build_session(), options.lake, dict(options.place)), options
        )
    except LakeError as error:
        _log.error("%s", error)
        return 1
    return 0


def _run(lake: Lake, options: argparse.Namespace) -> None:
    """Extract missing months, load pending ones, and rebuild what is out of date."""
    step_flags = {
        "with_gold": not options.skip_gold,
        "with_catalog": not options.skip_catalog,
    }
    if options.source:
        result = run_incremental(
            lake, *_read_releases_and_snapshots(lake, options.source), **step_flags
        )
    else:
        result = update_lake(lake, **step_flags)
    print(json.dumps(asdict(result)))


def _bootstrap(lake: Lake, options: argparse.Namespace) -> None:
    """Build every layer from the newest release, or else from the newest history in the lake."""
    if options.source:
        releases, snapshots = _read_releases_and_snapshots(lake, options.source)
        result = bootstrap_from_release(lake, snapshots, releases, options.overwrite)
    else:
        month = get_latest_history_month(lake)
        result = bootstrap(
            lake, read_history_snapshot(lake, month), month, options.overwrite
        )
    print(json.dumps(asdict(result)))
    if result.status != "ok":
        raise IntakeError(f"The history was refused: {result.status}")


def _reprocess(lake: Lake, options: argparse.Namespace) -> None:
    """Replace stored months with the named files of the landing folder."""
    result = reprocess_months(lake, lake.landing.read(options.files), options.overwrite)
    print(json.dumps({"replaced": result.months}))
    if len(result.months) < len(set(options.files)):
        raise IntakeError(
            "Some files replaced nothing: each needs a stored month of its own."
        )


def _extract(lake: Lake, options: argparse.Namespace) -> None:
    """Extract one month from a chosen patch of its release, and load it into Silver."""
    source_tables = _read_releases_and_snapshots(lake, options.source)
    result = correct_month(
        lake, *source_tables, options.month, options.patch, options.overwrite
    )
    print(json.dumps(asdict(result)))
    if result.status != "extracted":
        raise IntakeError(f"The month was not extracted: {result.status}")
    if not result.reloaded:
        raise IntakeError(
            "The extracted month has no trusted row, so Silver stays as it was."
        )


def _reload(lake: Lake, options: argparse.Namespace) -> None:
    """Replace all months of the newest release's snapshot, and rebuild the star."""
    releases, snapshots = _read_releases_and_snapshots(lake, options.source)
    result = reprocess_lake(lake, snapshots, releases, options.overwrite)
    print(json.dumps(asdict(result)))
    if result.status != "ok":
        raise IntakeError(f"The lake was not reprocessed in full: {result.status}")


def _append(lake: Lake, _: argparse.Namespace) -> None:
    """Add newly landed months to the star, keeping its facts and vehicle keys."""
    print(json.dumps(asdict(append_months(lake))))


def _ingest(lake: Lake, _: argparse.Namespace) -> None:
    """Stream newly landed files into Silver, skipping those that cannot be loaded."""
    print(json.dumps({"loaded": ingest_new_files(lake)}))


def _report_model(lake: Lake, options: argparse.Namespace) -> None:
    """Refresh the inflation table and the tables that a BI tool imports."""
    require_current_star(lake)
    responses = tables.read_inflation_responses(lake.spark, options.source)
    path = refresh_report_model(
        read_star(lake), write_inflation(responses, lake.root), lake.root
    )
    print(json.dumps({"report_model": path}))


def _sql(lake: Lake, options: argparse.Namespace) -> None:
    """Run a query against the lake's views; show its first rows, or write all as Parquet."""
    open_catalog(lake)
    _write_or_show(lake.spark.sql(options.query), options)


def _query(lake: Lake, options: argparse.Namespace) -> None:
    """Run a ready-made query on the tables of --source; it needs no lake."""
    _write_or_show(
        discover_queries()[options.name](lake.spark, options.source), options
    )


_COMMANDS = (
    _run,
    _bootstrap,
    _append,
    _reprocess,
    _extract,
    _reload,
    _ingest,
    _report_model,
    _sql,
    _query,
)
_LAKE_AND_SOURCE = ["lake", "source"]
_REQUIRED_OPTIONS = {
    _extract: _LAKE_AND_SOURCE,
    _reload: _LAKE_AND_SOURCE,
    _report_model: _LAKE_AND_SOURCE,
    _query: ["source"],
}


def _write_or_show(result: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.rows, truncate=False)


def _read_releases_and_snapshots(
    lake: Lake, source_dir: str
) -> tuple[DataFrame, DataFrame]:
    return tables.read_releases(lake.spark, source_dir), tables.read_snapshots(
        lake.spark, source_dir
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="motorlake", description="Run a vehicle price lake."
    )
    parser.add_argument("--lake", help="root folder of the lake")
    parser.add_argument("--source", help="folder with the input tables")
    parser.add_argument(
        "--place",
        nargs=2,
        action="append",
        default=[],
        metavar=("LAYER", "ROOT"),
        help=f"keep a layer under another root: {', '.join(LAYERS)}",
    )
    parser.set_defaults(command=_run, skip_gold=False, skip_catalog=False)
    subparsers = parser.add_subparsers(title="commands (default: run)")
    parsers = {}
    for command in _COMMANDS:
        name = command.__name__.strip("_").replace("_", "-")
        parsers[command] = subparsers.add_parser(name, help=command.__doc__)
        parsers[command].set_defaults(command=command)
    for command in (_bootstrap, _reprocess, _extract, _reload):
        parsers[command].add_argument(
            "--overwrite", action="store_true", help="replace output"
        )
    parsers[_reprocess].add_argument(
        "files", nargs="+", help="such as prices_2025_12.parquet"
    )
    parsers[_run].add_argument(
        "--skip-gold", action="store_true", help="keep the old star"
    )
    parsers[_run].add_argument(
        "--skip-catalog", action="store_true", help="do not verify it"
    )
    parsers[_extract].add_argument("month", type=int, help="such as 202608")
    parsers[_extract].add_argument(
        "--patch", type=int, default=0, help="of the month's release"
    )
    parsers[_sql].add_argument("query")
    query_names = sorted(discover_queries())
    parsers[_query].add_argument(
        "name", choices=query_names, metavar="NAME", help="%(choices)s"
    )
    for command in (_sql, _query):
        parsers[command].add_argument(
            "--output", help="new folder for the whole result"
        )
        parsers[command].add_argument(
            "--rows", type=int, default=20, help="rows to show"
        )
    return parser
