"""Command-line interface for running the similarity job, streaming jobs and built-in queries."""

import argparse
import json
import logging
from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from walletkin.operators.cleaning import CleaningRules
from walletkin.period import Period
from walletkin.plans.daily_store import DailyStore
from walletkin.plans.ingest import IngestedExports
from walletkin.plans.nightly import run_nightly_job
from walletkin.plans.similarity_job import run_similarity_job
from walletkin.queries import all_queries
from walletkin.queries.similarity import wallet_similarity
from walletkin.queries.standard import PERCENTILE, standard_rules
from walletkin.session import build_session
from walletkin.sinks.folder import PublishedFolder
from walletkin.sinks.targets import (
    CatalogTable,
    Connector,
    DocumentCollection,
    ScoreLines,
    Target,
)
from walletkin.sinks.versioned import CSV, VersionedTable
from walletkin.sources.csv_files import read_transactions_csv
from walletkin.sources.dataset import SCHEMAS, load
from walletkin.sources.export_lines import read_lines
from walletkin.sources.listing import extract_folder_date
from walletkin.sources.tables import ColumnMapping, read_connector, read_table
from walletkin.streaming.activity import ContractPopularity, WalletSessions
from walletkin.streaming.edges import EdgeRollup, HeavyEdgeAlerts, NewEdges
from walletkin.streaming.exports import ExportIngest
from walletkin.streaming.job import StreamJob
from walletkin.streaming.scores import LookupAnswers, SimilarityRefresh

STREAM_JOBS = {
    "edge-rollup": EdgeRollup,
    "new-edges": NewEdges,
    "heavy-edge-alerts": HeavyEdgeAlerts,
    "contract-popularity": ContractPopularity,
    "wallet-sessions": WalletSessions,
    "similarity-refresh": SimilarityRefresh,
    "lookup-answers": LookupAnswers,
    "export-ingest": ExportIngest,
}


def main(argv: Sequence[str] | None = None) -> None:
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("walletkin").setLevel(logging.INFO)
    options = _build_parser().parse_args(argv)
    options.command(options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="walletkin", description=__doc__, fromfile_prefix_chars="@"
    )
    subparsers = parser.add_subparsers(required=True)

    _add_score_arguments(
        subparsers.add_parser(
            "score", help="score all wallet pairs and replace a target with them"
        )
    )

    nightly_parser = subparsers.add_parser(
        "night",
        help="add a day's hourly batches to the daily counts, then score and publish",
    )
    nightly_parser.set_defaults(command=_run_nightly)
    nightly_parser.add_argument(
        "feed", help="a folder of Parquet files with single transactions"
    )
    nightly_parser.add_argument("store", help="the folder of the daily counts")
    nightly_parser.add_argument(
        "--last-day",
        metavar="DDMMYYYY",
        required=True,
        help="the day that has just ended",
    )
    nightly_parser.add_argument(
        "--days",
        type=int,
        default=30,
        help="the length of the scored period (default 30)",
    )
    _add_rule_and_target_arguments(nightly_parser)

    ingest_parser = subparsers.add_parser(
        "ingest", help="validate raw CSV files into a typed table and a quarantine"
    )
    ingest_parser.set_defaults(command=_run_ingest)
    ingest_parser.add_argument("source", help="a folder of CSV files, at any depth")
    ingest_parser.add_argument("target")
    ingest_parser.add_argument(
        "--last-day",
        metavar="DDMMYYYY",
        help="take only SOURCE/transactions/<day>/ of a period",
    )
    ingest_parser.add_argument(
        "--days", type=int, default=30, help="the length of that period (default 30)"
    )

    stream_parser = subparsers.add_parser(
        "stream", help="let a stream job catch up with the Parquet files in a folder"
    )
    stream_parser.set_defaults(command=_run_stream)
    stream_parser.add_argument("job", choices=STREAM_JOBS)
    stream_parser.add_argument("landing")
    stream_parser.add_argument(
        "root", help="the job's own folder, for its checkpoint and tables"
    )
    stream_parser.add_argument(
        "--data-dir", help="the standard tables, for jobs that start from the history"
    )

    query_parser = subparsers.add_parser(
        "query", help="run a ready-made query on a folder of the standard tables"
    )
    query_parser.set_defaults(command=_run_query)
    query_parser.add_argument("name", choices=all_queries(), metavar="NAME")
    query_parser.add_argument("data_dir")
    query_parser.add_argument(
        "--target",
        help="a folder to publish the result to, instead of showing its first rows",
    )

    subparsers.add_parser("list", help="describe the ready-made queries").set_defaults(
        command=_list_queries
    )

    folders_parser = subparsers.add_parser(
        "folders", help="print the folders that hold a versioned table's current files"
    )
    folders_parser.set_defaults(command=_list_folders)
    folders_parser.add_argument("target")
    folders_parser.add_argument(
        "--unused",
        action="store_true",
        help="print those of replaced and failed writes instead",
    )
    return parser


def _add_score_arguments(parser: argparse.ArgumentParser) -> None:
    parser.set_defaults(command=_run_score)
    parser.add_argument("--source", help="a path, or a table name")
    parser.add_argument(
        "--source-format",
        default="csv",
        help="csv (default), table, or any Spark data source",
    )
    parser.add_argument(
        "--source-option",
        type=_parse_key_value,
        action="append",
        default=[],
        metavar="KEY=VALUE",
    )
    parser.add_argument("--wallet-column", default=ColumnMapping.wallet)
    parser.add_argument("--contract-column", default=ColumnMapping.contract)
    parser.add_argument(
        "--count-column",
        default=ColumnMapping.count,
        help="empty if each row counts as one",
    )
    parser.add_argument(
        "--count-type",
        default="bigint",
        choices=["bigint", "double"],
        help="for a CSV source",
    )
    parser.add_argument(
        "--day-column", default=ColumnMapping.day, help="needed only with a period"
    )
    parser.add_argument(
        "--last-day",
        metavar="DDMMYYYY",
        help="score only the period that ends on this day",
    )
    parser.add_argument(
        "--days", type=int, default=30, help="the length of that period (default 30)"
    )
    _add_rule_and_target_arguments(parser)


def _add_rule_and_target_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--weight-percentile",
        type=float,
        default=99,
        help="default 99; 0 turns the cut off",
    )
    parser.add_argument(
        "--popularity-percentile",
        type=float,
        default=99,
        help="default 99; 0 turns the cut off",
    )
    parser.add_argument(
        "--block", default="", metavar="ADDRESS,...", help="contracts to leave out"
    )
    parser.add_argument("--target", help="a folder")
    parser.add_argument(
        "--target-format",
        default="json",
        help="json (default), lines, csv, parquet, or the connector of a document store, such as mongodb",
    )
    parser.add_argument(
        "--target-table",
        help="a table name to point at the target, which is then Parquet",
    )
    parser.add_argument(
        "--target-option",
        type=_parse_key_value,
        action="append",
        default=[],
        metavar="KEY=VALUE",
    )


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, not {text!r}")
    return key, value


def _run_score(options: argparse.Namespace) -> None:
    rules = _rules(options)
    period = (
        None
        if options.last_day is None
        else Period.ending(options.last_day, options.days)
    )
    spark = build_session()
    target = _build_target(spark, options)
    print(
        json.dumps(
            asdict(
                run_similarity_job(_read_source(spark, options), target, rules, period)
            )
        )
    )


def _run_nightly(options: argparse.Namespace) -> None:
    rules, spark = _rules(options), build_session()
    feed = spark.read.schema(SCHEMAS["tx_feed"]).parquet(options.feed)
    store = DailyStore(spark, options.store)
    print(
        json.dumps(
            asdict(
                run_nightly_job(
                    feed,
                    store,
                    _build_target(spark, options),
                    rules,
                    options.last_day,
                    options.days,
                )
            )
        )
    )


def _rules(options: argparse.Namespace) -> CleaningRules:
    blocklist = [address for address in options.block.split(",") if address]
    return CleaningRules(
        options.weight_percentile, options.popularity_percentile, blocklist
    )


def _read_source(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    day_column = None if options.last_day is None else options.day_column
    mapping = ColumnMapping(
        options.wallet_column,
        options.contract_column,
        options.count_column or None,
        day_column,
    )
    if options.source_format == "csv":
        return read_transactions_csv(
            spark, _required(options, "source"), mapping, options.count_type
        )
    if options.source_format == "table":
        return read_table(spark, _required(options, "source"), mapping)
    path_option = {"path": options.source} if options.source else {}
    return read_connector(
        spark, options.source_format, path_option | dict(options.source_option), mapping
    )


def _build_target(spark: SparkSession, options: argparse.Namespace) -> Target:
    if options.target_table:
        return CatalogTable(spark, options.target_table, _required(options, "target"))
    match options.target_format:
        case "json":
            return DocumentCollection.in_folder(spark, _required(options, "target"))
        case "lines":
            return ScoreLines(spark, _required(options, "target"))
        case "csv":
            return PublishedFolder(spark, _required(options, "target"), CSV)
        case "parquet":
            return PublishedFolder(spark, _required(options, "target"))
    return DocumentCollection(
        Connector(spark, options.target_format, dict(options.target_option))
    )


def _required(options: argparse.Namespace, name: str) -> str:
    if not getattr(options, name):
        raise SystemExit(f"--{name.replace('_', '-')} is required here")
    return getattr(options, name)


def _run_ingest(options: argparse.Namespace) -> None:
    period = (
        None
        if options.last_day is None
        else Period.ending(options.last_day, options.days)
    )
    spark = build_session()
    path_filter = (
        None
        if period is None
        else period.holds(extract_folder_date(col("path"), "", "transactions"))
    )
    ingested = IngestedExports(spark, options.target)
    ingested.replace(read_lines(spark, options.source, path_filter))
    print(
        json.dumps(dict(ingested.line_statuses().groupBy("status").count().collect()))
    )


def _run_stream(options: argparse.Namespace) -> None:
    _build_stream_job(build_session(), options).catch_up(options.landing)


def _build_stream_job(spark: SparkSession, options: argparse.Namespace) -> StreamJob:
    job_class = STREAM_JOBS[options.job]
    if job_class in (EdgeRollup, ContractPopularity, WalletSessions, ExportIngest):
        return job_class(spark, options.root)
    data_dir = _required(options, "data_dir")
    if job_class is LookupAnswers:
        return job_class(spark, options.root, wallet_similarity(spark, data_dir))
    extra_args = {
        NewEdges: [],
        HeavyEdgeAlerts: [PERCENTILE],
        SimilarityRefresh: [standard_rules(spark, data_dir)],
    }
    return job_class(
        spark, options.root, load(spark, data_dir, "tx_daily"), *extra_args[job_class]
    )


def _run_query(options: argparse.Namespace) -> None:
    spark = build_session()
    result = all_queries()[options.name](spark, options.data_dir)
    if options.target:
        PublishedFolder(spark, options.target).replace(result)
    else:
        result.show(truncate=60)


def _list_queries(_: argparse.Namespace) -> None:
    for name, query in all_queries().items():
        print(f"{name}: {query.__doc__}")


def _list_folders(options: argparse.Namespace) -> None:
    table = VersionedTable(build_session(), options.target)
    for folder in table.unused_folders() if options.unused else table.paths():
        print(folder)
