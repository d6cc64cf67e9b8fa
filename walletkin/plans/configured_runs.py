"""Batched cleaning runs, configured by a table of raw settings."""

import logging
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    date_from_unix_date,
    date_sub,
    explode,
    expr,
    lit,
    sequence,
    split,
    unix_date,
    when,
)

from walletkin.functions.addresses import AddressPacking
from walletkin.functions.aggregates import total
from walletkin.functions.parsing import parse_day_first_date, parse_decimal
from walletkin.operators.cleaning import drop_self_edges, exceeds_threshold
from walletkin.operators.edges import EDGE_KEY, contract_popularity, roll_up
from walletkin.operators.joins import MAX_TASKS, MIN_ROWS_PER_TASK
from walletkin.operators.percentiles import compute_quantiles
from walletkin.sinks.versioned import VersionedTable
from walletkin.workspace import ADDRESS_CODEC, materialize, materialize_measured

logger = logging.getLogger(__name__)

# The target number of edges one task writes across all runs; sorting them takes about 150 MB.
COPIES_PER_TASK = 1_000_000

_PERIOD_COLUMNS = ["first_day", "last_day"]
_METRIC_COLUMNS = {"weight": "interactions_num", "popularity": "n_wallets"}


def parse_settings(raw_settings: DataFrame) -> DataFrame:
    """Parse and validate the settings for each ``run_id``.

    For an invalid row, ``bad_setting`` names the first invalid setting and all parsed values are null.
    A percentile that is 0 or non-numeric is parsed as null, which disables its filter.
    """
    last_day = parse_day_first_date(col("start_date"))
    n_days = when(
        col("dates_range").rlike(r"\A[0-9]{1,4}\z"), col("dates_range").try_cast("int")
    )
    checks = {
        "start_date": last_day.isNotNull(),
        "dates_range": n_days >= 1,
        "remove_contracts": col("remove_contracts").isNotNull(),
        "remove_wallets_percentile": _is_valid_percentile(
            col("remove_wallets_percentile")
        ),
        "remove_contracts_percentile": _is_valid_percentile(
            col("remove_contracts_percentile")
        ),
        "target_name": col("target_name") != "",
    }
    settings = {
        "first_day": date_sub(last_day, n_days - 1),
        "last_day": last_day,
        "blocked": array_distinct(array_remove(split("remove_contracts", ","), "")),
        "weight_percentile": _parse_percentile(col("remove_wallets_percentile")),
        "popularity_percentile": _parse_percentile(col("remove_contracts_percentile")),
        "target_name": col("target_name"),
    }
    first_failure = coalesce(
        *[when(~check.eqNullSafe(True), name) for name, check in checks.items()]
    )
    parsed_columns = [
        when(col("bad_setting").isNull(), value).alias(name)
        for name, value in settings.items()
    ]
    return raw_settings.withColumn("bad_setting", first_failure).select(
        "run_id", "bad_setting", *parsed_columns
    )


def _is_valid_percentile(text: Column) -> Column:
    return (text != "") & coalesce(parse_decimal(text).between(0, 100), lit(True))


def _parse_percentile(text: Column) -> Column:
    return when(parse_decimal(text) != 0, parse_decimal(text))


def run_configured_cleaning(
    raw_settings: DataFrame, transactions: DataFrame, root: str
) -> DataFrame:
    """Clean the transactions for every valid row of settings and summarise each run.

    Cleaned edges are written to ``<root>/kept_edges``, partitioned by run, and invalid settings to
    ``<root>/rejected_settings``. All runs share one plan: transactions are scanned once, and runs
    over the same period share its roll-up.
    """
    spark = transactions.sparkSession
    settings, metrics = materialize_measured(
        parse_settings(raw_settings),
        rejected=count("bad_setting"),
        first=F.min(unix_date("first_day")),
        last=F.max(unix_date("last_day")),
    )
    rejected_table = VersionedTable(spark, f"{root}/rejected_settings")
    rejected_table.replace(
        settings.filter(col("bad_setting").isNotNull()).select("run_id", "bad_setting")
    )
    if metrics["rejected"]:
        logger.warning(
            "%d of %d runs were rejected; see %s",
            metrics["rejected"],
            metrics["rows"],
            rejected_table.root,
        )
    runs = settings.filter(col("bad_setting").isNull())

    first_day, last_day = (
        date_from_unix_date(lit(metrics[bound]).cast("int"))
        for bound in ("first", "last")
    )
    period_days = (
        runs.select(*_PERIOD_COLUMNS)
        .distinct()
        .withColumn("date_", explode(sequence(*_PERIOD_COLUMNS)))
    )
    packing = AddressPacking.of(transactions, *EDGE_KEY)
    period_transactions = packing.pack(
        transactions.filter(col("date_").between(first_day, last_day)), *EDGE_KEY
    )
    period_transactions = period_transactions.join(materialize(period_days), "date_")
    edges = materialize(roll_up(period_transactions, _PERIOD_COLUMNS), ADDRESS_CODEC)
    popularity = materialize(contract_popularity(edges, _PERIOD_COLUMNS))
    thresholds = _compute_thresholds(runs, {"weight": edges, "popularity": popularity})

    cleaned_table = VersionedTable(spark, f"{root}/kept_edges", partition_by="run_id")
    cleaned_table.replace(
        _clean_edges_per_run(runs, thresholds, edges, popularity, packing)
    )
    return _summarise_runs(
        thresholds, popularity, packing.pack(cleaned_table.read(), "to_address")
    )


def _compute_thresholds(runs: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Return each run's period and both thresholds. A quantile shared by several runs is computed once."""
    quantile_key = [*_PERIOD_COLUMNS, "measure", "quantile"]
    quantiles = runs.select(
        "run_id",
        *_PERIOD_COLUMNS,
        *[(col(f"{name}_percentile") / 100).alias(name) for name in _METRIC_COLUMNS],
    )
    quantiles = quantiles.unpivot(
        ["run_id", *_PERIOD_COLUMNS], list(_METRIC_COLUMNS), "measure", "quantile"
    )
    weights, popularities = (
        tables[name].select(
            *_PERIOD_COLUMNS, lit(name).alias("measure"), col(column).alias("value")
        )
        for name, column in _METRIC_COLUMNS.items()
    )
    thresholds = compute_quantiles(
        weights.union(popularities).join(
            quantiles.select(*quantile_key).distinct(), [*_PERIOD_COLUMNS, "measure"]
        ),
        quantile_key,
    )
    columns = [
        expr(f"max(threshold) FILTER (WHERE measure = '{name}') AS {name}_threshold")
        for name in _METRIC_COLUMNS
    ]
    return materialize(
        quantiles.join(thresholds, quantile_key, "left")
        .groupBy("run_id", *_PERIOD_COLUMNS)
        .agg(*columns)
    )


def _clean_edges_per_run(
    runs: DataFrame,
    thresholds: DataFrame,
    edges: DataFrame,
    popularity: DataFrame,
    packing: AddressPacking,
) -> DataFrame:
    """Apply each run's cleaning rules to the edges of its period.

    Edges are replicated per run last. Partitions are sized by the number of replicated rows that
    each task must sort before writing.
    """
    hubs = popularity.join(thresholds, _PERIOD_COLUMNS).filter(
        exceeds_threshold("n_wallets", col("popularity_threshold"))
    )
    blocked = packing.pack(
        runs.select("run_id", explode("blocked").alias("to_address")), "to_address"
    )
    excluded = hubs.select("run_id", "to_address").union(blocked)
    excluded = materialize(
        excluded.groupBy("to_address").agg(collect_set("run_id").alias("excluded_from"))
    )
    [n_copies] = (
        popularity.join(thresholds, _PERIOD_COLUMNS).agg(total("n_wallets")).first()
    )
    parallelism = min(
        edges.sparkSession.sparkContext.defaultParallelism, n_copies / MIN_ROWS_PER_TASK
    )
    n_partitions = min(
        math.ceil(max(2, parallelism, n_copies / COPIES_PER_TASK)), MAX_TASKS
    )
    repartitioned = (
        drop_self_edges(edges)
        .join(excluded, "to_address", "left")
        .repartitionByRange(n_partitions, *EDGE_KEY)
    )
    return (
        packing.unpack(repartitioned, *EDGE_KEY)
        .join(thresholds, _PERIOD_COLUMNS)
        .filter(~exceeds_threshold("interactions_num", col("weight_threshold")))
        .filter("array_contains(excluded_from, run_id) IS NOT TRUE")
        .select(*EDGE_KEY, "interactions_num", "run_id")
        .sortWithinPartitions("run_id", "from_address")
    )


def _summarise_runs(
    thresholds: DataFrame, popularity: DataFrame, cleaned_edges: DataFrame
) -> DataFrame:
    edge_counts = popularity.groupBy(*_PERIOD_COLUMNS).agg(
        total("n_wallets").alias("n_edges")
    )
    wallet_counts = cleaned_edges.groupBy("run_id").agg(
        count_distinct("from_address").alias("n_wallets")
    )
    contract_stats = (
        contract_popularity(cleaned_edges, ["run_id"])
        .groupBy("run_id")
        .agg(
            total("n_wallets").alias("n_kept"),
            count("*").alias("n_contracts"),
            total(col("n_wallets") * col("n_wallets")).alias("pair_work"),
        )
    )
    summary = (
        thresholds.join(edge_counts, _PERIOD_COLUMNS, "left")
        .join(wallet_counts, "run_id", "left")
        .join(contract_stats, "run_id", "left")
    )
    count_columns = ["n_kept", "n_wallets", "n_contracts", "pair_work"]
    summary = summary.select(
        "run_id", "n_edges", "weight_threshold", "popularity_threshold", *count_columns
    )
    return summary.fillna(0, ["n_edges", *count_columns])
