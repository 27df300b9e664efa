"""The command line: the two end-to-end jobs, reports from their saved searches, and any ready-made query."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict, replace
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from nextcase.jobs.search import SavedSearch, Search
from nextcase.jobs.tuning import (
    FULL_SEARCH,
    MAIN_MARKETS,
    QUICK_SEARCH,
    run_per_market,
    run_single_market,
)
from nextcase.operators.catalog import filter_stocked
from nextcase.operators.holdout import Holdout
from nextcase.operators.ratings import PER_MARKET_MAPPING, Roles
from nextcase.plans import (
    catalog,
    evaluation,
    intake,
    matrix,
    offers,
    ratings,
    streams,
    training,
)
from nextcase.session import build_session
from nextcase.sources.catalog_files import read_catalog
from nextcase.sources.object_store import ObjectStore
from nextcase.sources.warehouse import ExternalTable, TableName, create_table

_TABLE_HELP = "a catalog name, a Parquet location, or @FILE with the format and options of a data source as JSON"


def get_builtin_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of `nextcase.plans`, keyed by name."""
    return {
        name: function
        for module in (
            catalog,
            evaluation,
            intake,
            matrix,
            offers,
            ratings,
            streams,
            training,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a CLI command, reusing the ``spark`` session if provided."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, query in sorted(get_builtin_queries().items()):
            print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("nextcase").setLevel(logging.INFO)
    options.run(spark or build_session(f"nextcase {options.command}"), options)


def _single_market(spark: SparkSession, options: argparse.Namespace) -> None:
    mapping = Roles(
        options.store_column, options.product_column, options.quantity_column
    )
    result = run_single_market(
        spark,
        options.sales,
        options.catalog,
        options.target,
        mapping,
        _build_search(options),
        options.search_folder,
    )
    _print_best_params(result.search)


def _per_market(spark: SparkSession, options: argparse.Namespace) -> None:
    mapping = Roles(
        options.store_column,
        options.product_column,
        options.quantity_column,
        options.market_column,
    )
    job_args = (
        options.sales,
        options.catalog,
        options.target,
        options.markets,
        mapping,
        _build_search(options),
    )
    result = run_per_market(spark, *job_args, refresh=options.refresh)
    for market, search in result.searches.items():
        _print_best_params(search, market=market)


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    _write_or_show(
        get_builtin_queries()[options.name](spark, options.data), options.target
    )


def _candidate_scores(spark: SparkSession, options: argparse.Namespace) -> None:
    _write_or_show(
        SavedSearch(spark, options.search_folder).scores(*options.param_id),
        options.target,
    )


def _store_report(spark: SparkSession, options: argparse.Namespace) -> None:
    stocked_products = filter_stocked(read_catalog(ObjectStore(spark, options.catalog)))
    report = SavedSearch(spark, options.search_folder).store_report(
        stocked_products, options.store, options.offers
    )
    print(
        json.dumps(
            {
                "products": report.products,
                "scores": report.scores,
                "descriptions": report.descriptions,
            }
        )
    )
    _write_or_show(report.comparison, options.target)


def _write_or_show(df: DataFrame, target: TableName | None) -> None:
    if target:
        create_table(df, target)
    else:
        df.show(truncate=40)


def _table(argument: str) -> TableName:
    """Parse a table argument. ``@FILE`` loads data source options from JSON, keeping passwords off the command line."""
    if not argument.startswith("@"):
        return argument
    options = json.loads(Path(argument[1:]).read_text())
    return ExternalTable(options.pop("format", "jdbc"), options)


def _build_search(options: argparse.Namespace) -> Search:
    holdout = Holdout(fraction=options.holdout, seed=options.seed)
    overrides = {
        name: getattr(options, name) for name in ("grid", "repeats", "repeats_per_save")
    }
    return replace(options.search, holdout=holdout, **overrides)


def _print_best_params(search: SavedSearch, **labels: str) -> None:
    print(
        json.dumps(
            {
                **labels,
                **asdict(search.best),
                "rmse": search.best_error,
                "search_folder": search.folder,
            }
        )
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="nextcase", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)

    single_market = commands.add_parser(
        "single-market", help="tune one market and publish its scores as a new table"
    )
    _add_job_options(single_market, QUICK_SEARCH)
    single_market.add_argument(
        "--target",
        required=True,
        type=_table,
        help=f"the new table of scores: {_TABLE_HELP}",
    )
    single_market.add_argument(
        "--search-folder",
        help="where to keep the search, so that a second run can resume it",
    )
    single_market.set_defaults(run=_single_market)

    per_market = commands.add_parser(
        "per-market", help="tune each market and publish its scores in one table"
    )
    _add_job_options(per_market, FULL_SEARCH)
    per_market.add_argument(
        "--target",
        required=True,
        help="the table of scores: a catalog name or a Parquet location",
    )
    per_market.add_argument(
        "--refresh",
        action="store_true",
        help="also publish markets whose inputs are unchanged",
    )
    per_market.add_argument("--markets", nargs="+", default=MAIN_MARKETS)
    per_market.add_argument("--market-column", default=PER_MARKET_MAPPING.market)
    per_market.set_defaults(run=_per_market)

    query = commands.add_parser("query", help="run a ready-made query")
    query.add_argument("name", choices=sorted(get_builtin_queries()), metavar="name")
    query.add_argument(
        "--data", required=True, help="the folder that holds the standard tables"
    )
    query.set_defaults(run=_query)

    candidates = commands.add_parser(
        "candidate-scores", help="score with any candidates of a saved search"
    )
    candidates.add_argument("--search-folder", required=True)
    candidates.add_argument(
        "--param-id", type=int, nargs="+", default=[], help="default: all candidates"
    )
    candidates.set_defaults(run=_candidate_scores)

    report = commands.add_parser(
        "store-report", help="show one store's offers by the winner of a saved search"
    )
    report.add_argument("--search-folder", required=True)
    report.add_argument(
        "--catalog",
        required=True,
        help="the catalogue's CSV file, or a folder of such files",
    )
    report.add_argument("--store", required=True)
    report.add_argument("--offers", type=int, default=5)
    report.set_defaults(run=_store_report)

    for command in (query, candidates, report):
        command.add_argument(
            "--target",
            type=_table,
            help="a new table for the result; without it, rows are shown",
        )

    commands.add_parser("list", help="list the ready-made queries")
    return parser


def _add_job_options(parser: argparse.ArgumentParser, search: Search) -> None:
    parser.add_argument(
        "--sales", required=True, type=_table, help=f"the sales table: {_TABLE_HELP}"
    )
    parser.add_argument(
        "--catalog",
        required=True,
        help="the catalogue's CSV file, or a folder of such files",
    )
    for field in ("store", "product", "quantity"):
        parser.add_argument(
            f"--{field}-column", default=getattr(PER_MARKET_MAPPING, field)
        )
    parser.add_argument(
        "--grid",
        type=json.loads,
        default=search.grid,
        help="JSON; default: %(default)s",
    )
    parser.add_argument("--repeats", type=int, default=search.repeats)
    parser.add_argument("--repeats-per-save", type=int, default=search.repeats_per_save)
    parser.add_argument(
        "--holdout",
        type=float,
        default=search.holdout.fraction,
        help="the fraction to hide",
    )
    parser.add_argument("--seed", type=int, default=search.holdout.seed)
    parser.set_defaults(search=search)
