"""Extract regions from map releases, load them into tables and analyse them."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, ArgumentTypeError
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from terracut.model import (
    DEFAULT_RELEASE,
    Dataset,
    DatasetError,
    DatasetSelection,
    Region,
    resolve_datasets,
)
from terracut.operators.features import union_by_name
from terracut.plans.named import NamedQuery, discover_queries
from terracut.plans.release.crawl import crawl
from terracut.plans.release.extract import count_in_region, extract_all
from terracut.plans.release.load import load_tables
from terracut.plans.release.publish import (
    DEFAULT_PREFIX,
    PublishResult,
    extract_and_publish,
    publish_datasets,
)
from terracut.plans.release.refresh import refresh_region
from terracut.plans.release.saved_queries import (
    buildings_preview,
    places_preview,
    theme_counts,
)
from terracut.plans.release.upkeep import maintain, reopen_database, roll_back
from terracut.session import create_session
from terracut.sources.catalog import Database
from terracut.sources.parquet import Output
from terracut.sources.results import write_result

log = logging.getLogger("terracut")

MAX_DISPLAY_ROWS = 100

SAVED_QUERIES = {
    "list-tables": Database.tables,
    "preview-places": places_preview,
    "preview-buildings": buildings_preview,
    "count-by-theme": theme_counts,
}


def count_datasets(
    spark: SparkSession, source: str, datasets: DatasetSelection = None, **selection
) -> DataFrame:
    """Count each dataset's features in the region without extracting them."""
    return union_by_name(
        count_in_region(spark, source, dataset, **selection)
        for dataset in resolve_datasets(datasets)
    )


def run_saved_query(
    spark: SparkSession,
    saved: str,
    database_name: str,
    warehouse: str | None = None,
    iceberg_catalog: str | None = None,
) -> DataFrame:
    """Run a saved query against a loaded database."""
    if warehouse:
        reopen_database(spark, warehouse, database_name)
    return SAVED_QUERIES[saved](Database(spark, database_name, iceberg_catalog))


def run_named_query(
    spark: SparkSession, query: str, data_dir: str, **options
) -> DataFrame:
    """Run a named query against a data directory."""
    query_func = discover_queries()[query]
    if unknown_options := sorted(options.keys() - set(_get_query_options(query_func))):
        raise ValueError(
            f"{query} takes no {', '.join(map(_to_cli_flag, unknown_options))}"
        )
    return query_func(spark, data_dir, **options)


def _get_query_options(query: NamedQuery) -> list[str]:
    return list(inspect.signature(query).parameters)[2:]


def _to_cli_flag(option: str) -> str:
    return "--" + option.replace("_", "-")


def _with_argument_errors(parse: Callable[[str], object]) -> Callable[[str], object]:
    def convert(text: str) -> object:
        try:
            return parse(text)
        except ValueError as error:
            raise ArgumentTypeError(str(error)) from error

    return convert


def _validate_query_name(name: str) -> str:
    if name not in discover_queries():
        raise ArgumentTypeError(
            f"there is no query {name!r}; 'terracut queries' lists them"
        )
    return name


# Each argument's dest matches the name of the job parameter it is passed to.
ARGUMENTS = {
    "source": {
        "help": "the folder that holds release/<release>/theme=<theme>/type=<type>, or for load the extracts"
    },
    "output": {"help": "the folder for the extracts"},
    "staging": {"help": "the folder in which extracts wait to be published"},
    "destination": {"help": "the bucket or folder to publish to"},
    "prefix": {"help": "the folder to crawl"},
    "warehouse_location": {"help": "the folder for the tables' files"},
    "database_name": {"help": "the catalog database"},
    "table": {"help": "the table, as in places_place"},
    "moment": {
        "type": _with_argument_errors(datetime.fromisoformat),
        "help": "as in 2025-01-22T00:00Z",
    },
    "saved": {"choices": SAVED_QUERIES},
    "query": {"type": _validate_query_name, "help": "a name from 'terracut queries'"},
    "data_dir": {"help": "a folder with one <table>.parquet for each table"},
    "--release": {"help": f"default: {DEFAULT_RELEASE}"},
    "--region": {
        "type": _with_argument_errors(Region.parse),
        "metavar": "W,S,E,N",
        "help": "as in --region=-80,45,-79,47",
    },
    "--dataset": {
        "dest": "datasets",
        "action": "append",
        "type": _with_argument_errors(Dataset.parse),
        "metavar": "THEME:TYPE",
        "help": "may be repeated; default: places, buildings and boundaries",
    },
    "--prefix": {
        "help": f"the folder below the destination; default: {DEFAULT_PREFIX}"
    },
    "--drop-repeats": {"action": "store_true", "help": "keep one row for each id"},
    "--keep-versions": {
        "type": int,
        "help": "expire all but this many of a table's newest versions",
    },
    "--target-bytes": {
        "type": int,
        "help": "the size of a data file; default: 512 MiB",
    },
    "--warehouse": {"help": "reopen the database from this folder first"},
    "--iceberg-catalog": {"help": "use the tables of this Iceberg catalog"},
    "--output": {
        "help": "the folder for what the query writes; default: scratch space"
    },
    "--word": {"help": "the word to search for"},
    "--category": {"help": "the category of place to look for"},
    "--country-code": {"help": "the country to extract"},
    "--results": {
        "help": f"store the whole result as CSV below this folder instead of showing {MAX_DISPLAY_ROWS} rows"
    },
}
SELECTION_FLAGS = "--release --region --dataset"
DATABASE = "warehouse_location database_name"
STORAGE = "--keep-versions --iceberg-catalog"
COMMANDS = {
    "count": (count_datasets, f"source {SELECTION_FLAGS}"),
    "extract": (extract_all, f"source output {SELECTION_FLAGS}"),
    "publish": (publish_datasets, "staging destination --prefix"),
    "extract-and-publish": (
        extract_and_publish,
        f"source staging destination --prefix {SELECTION_FLAGS}",
    ),
    "crawl": (crawl, "prefix database_name"),
    "load": (load_tables, f"source {DATABASE} --dataset --drop-repeats {STORAGE}"),
    "refresh": (
        refresh_region,
        f"source staging destination {DATABASE} --prefix {SELECTION_FLAGS} {STORAGE}",
    ),
    "maintain": (maintain, f"{DATABASE} table --keep-versions --target-bytes"),
    "roll-back": (roll_back, f"{DATABASE} table moment"),
    "saved": (
        run_saved_query,
        "saved database_name --warehouse --iceberg-catalog --results",
    ),
    "query": (
        run_named_query,
        "query data_dir --region --output --word --category --country-code --results",
    ),
}


def _summary(func: Callable) -> str:
    return inspect.getdoc(func).splitlines()[0].replace("``", "")


def build_parser() -> ArgumentParser:
    """Build a parser with one subcommand per job, using the job's docstring as help text."""
    parser = ArgumentParser(prog="terracut", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (job, arguments) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=_summary(job), description=inspect.getdoc(job)
        )
        for argument in arguments.split():
            subparser.add_argument(argument, **ARGUMENTS[argument])
    subparsers.add_parser("queries", help="List the named queries.")
    return parser


def _print_result(result: object) -> None:
    match result:
        case DataFrame():
            result.show(MAX_DISPLAY_ROWS, truncate=80)
        case Database():
            _print_result(result.tables())
        case PublishResult():
            _print_result(result.staged + result.published)
        case list():
            for item in result:
                _print_result(item)
        case Output():
            print(result.location)
        case _:
            print(result)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    kwargs = {
        name: value
        for name, value in vars(build_parser().parse_args(argv)).items()
        if value is not None
    }
    command = kwargs.pop("command")
    results_dir = kwargs.pop("results", None)
    if command == "queries":
        for name, query in sorted(discover_queries().items()):
            print(
                f"{name}: {_summary(query)}",
                *(f"[{_to_cli_flag(option)}]" for option in _get_query_options(query)),
            )
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    job, _ = COMMANDS[command]
    try:
        result = job(create_session(), **kwargs)
    except (AnalysisException, DatasetError, ValueError) as error:
        log.error("%s", f"{error}: {error.__cause__}" if error.__cause__ else error)
        return 1
    _print_result(write_result(result, results_dir) if results_dir else result)
    return 0
