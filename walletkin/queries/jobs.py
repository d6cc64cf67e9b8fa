"""End-to-end jobs from source to target. Each publishes to a new scratch directory and reads the output back."""

import uuid
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, count, lit

from walletkin.filesystem import FileSystem
from walletkin.operators.cleaning import CleaningRules
from walletkin.plans.configured_runs import parse_settings, run_configured_cleaning
from walletkin.plans.daily_store import DailyStore
from walletkin.plans.ingest import IngestedExports, run_dated_files_job
from walletkin.plans.nightly import run_nightly_job
from walletkin.plans.similarity_job import run_similarity_job
from walletkin.plans.weekly_history import backfill_weeks, find_recurring_pairs
from walletkin.queries.files import INGEST_CSV_EXPORTS_SQL, PERIOD_DAYS_SQL
from walletkin.queries.similarity import wallet_similarity
from walletkin.queries.standard import (
    DAILY_PREFIX,
    IN_PERIOD,
    PERCENTILE,
    PERIOD,
    SCORES_SQL,
    STANDARD_RUN_CTE,
    build_run_cte,
    standard_rules,
)
from walletkin.sinks.folder import PublishedFolder
from walletkin.sinks.folder_store import FolderStore
from walletkin.sinks.targets import (
    CatalogTable,
    DocumentCollection,
    ScoreLines,
    to_documents,
)
from walletkin.sources.dataset import load
from walletkin.sources.tables import ColumnMapping, as_transactions, read_table
from walletkin.workspace import materialize, new_scratch_path

NIGHTLY_RUN_DATES = [date(2022, 12, 19), date(2022, 12, 20), date(2022, 12, 21)]
RECEIPT_ACTIONS_MAPPING = ColumnMapping(
    wallet="sender_account",
    contract="receiver_account",
    count=None,
    day=None,
    identity=("receipt_id", "action_index"),
)


def warehouse_similarity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score transactions from a catalog table and overwrite the result table."""
    source_view, result_table = (
        f"walletkin_{role}_{uuid.uuid4().hex}" for role in ("transactions", "scores")
    )
    load(spark, data_dir, "tx_daily").createTempView(source_view)
    target = CatalogTable(spark, result_table, new_scratch_path(spark, "scores"))
    try:
        target.replace(
            spark.sql("SELECT '' AS wallet_1, '' AS wallet_2, 0D AS similarity LIMIT 0")
        )
        run_similarity_job(
            read_table(spark, source_view), target, standard_rules(spark, data_dir)
        )
        return target.read()
    finally:
        # Drop only the catalog entries. The table is external, so the returned DataFrame remains readable.
        spark.catalog.dropTempView(source_view)
        spark.sql(f"DROP TABLE IF EXISTS {result_table}")


WAREHOUSE_SIMILARITY_JOB_SQL = f"WITH {STANDARD_RUN_CTE} {SCORES_SQL}"


def custom_source_similarity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score receipt actions, a source with different column names and no count column."""
    transactions = as_transactions(
        load(spark, data_dir, "receipt_actions"), RECEIPT_ACTIONS_MAPPING
    )
    target = PublishedFolder(spark, new_scratch_path(spark, "scores"))
    run_similarity_job(transactions, target, CleaningRules(PERCENTILE, PERCENTILE))
    return target.read()


_ACTIONS_SQL = """
SELECT DISTINCT receipt_id, action_index, sender_account AS from_address, receiver_account AS to_address, 1 AS tx_count
FROM receipt_actions"""
CUSTOM_SOURCE_SIMILARITY_JOB_SQL = f"WITH {build_run_cte(_ACTIONS_SQL, 'SELECT NULL::VARCHAR AS to_address')} {SCORES_SQL}"


def windowed_similarity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score only the transactions in the standard period."""
    target = PublishedFolder(spark, new_scratch_path(spark, "scores"))
    run_similarity_job(
        load(spark, data_dir, "tx_daily"),
        target,
        standard_rules(spark, data_dir),
        PERIOD,
    )
    return target.read()


WINDOWED_SIMILARITY_JOB_SQL = (
    f"WITH {build_run_cte(f'FROM tx_daily WHERE date_ {IN_PERIOD}')} {SCORES_SQL}"
)


def nightly_similarity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the history, run the nightly job for three dates and summarize the shared target after each run."""
    store = DailyStore(spark, new_scratch_path(spark, "daily"))
    target = PublishedFolder(spark, new_scratch_path(spark, "scores"))
    store.add(load(spark, data_dir, "tx_daily"), "history")
    summaries = []
    for last_day in NIGHTLY_RUN_DATES:
        run_nightly_job(
            load(spark, data_dir, "tx_feed"),
            store,
            target,
            standard_rules(spark, data_dir),
            last_day,
        )
        scores_by_wallet = spark.read.parquet(target.root).groupBy(
            lit(last_day).alias("last_day"), "wallet_1"
        )
        agg_exprs = count("*").alias("n_pairs"), F.sum("similarity").alias(
            "similarity_sum"
        )
        summaries.append(materialize(scores_by_wallet.agg(*agg_exprs)))
    return reduce(DataFrame.union, summaries)


_NIGHTLY_COUNTS_TEMPLATE = """
FROM (SELECT date_, from_address, to_address, tx_count FROM tx_daily UNION ALL
      SELECT block_time::DATE, from_address, to_address, 1
      FROM (SELECT DISTINCT * FROM tx_feed) WHERE batch_hour <= DATE '{0}' + 1)
WHERE date_ BETWEEN DATE '{0}' - 29 AND DATE '{0}'"""
NIGHTLY_SIMILARITY_JOB_SQL = " UNION ALL ".join(
    f"""SELECT DATE '{run_date}' AS last_day, wallet_1, count(*) AS n_pairs, sum(similarity) AS similarity_sum
        FROM (WITH {build_run_cte(_NIGHTLY_COUNTS_TEMPLATE.format(run_date))} {SCORES_SQL}) GROUP BY wallet_1"""
    for run_date in NIGHTLY_RUN_DATES
)


def publish_store_collections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all-time scores to two document collections, then overwrite one with the standard period's scores."""
    transactions = load(spark, data_dir, "tx_daily")
    rules = standard_rules(spark, data_dir)
    store_path = new_scratch_path(spark, "store")
    fs = FileSystem(spark, store_path)
    fs.make_folder(store_path)
    spark.dataSource.register(FolderStore)
    options = {"store": fs.absolute_path(store_path)}
    names = ["all_time", "current"]
    collections = {
        name: DocumentCollection.in_store(spark, FolderStore.name(), options, name)
        for name in names
    }

    scores = materialize(wallet_similarity(spark, data_dir))
    for collection in collections.values():
        collection.replace(scores)
    run_similarity_job(transactions, collections["current"], rules, PERIOD)
    documents = [
        collections[name].read().select(lit(name).alias("collection"), "*")
        for name in names
    ]
    return reduce(DataFrame.union, documents)


PUBLISH_STORE_COLLECTIONS_SQL = f"""
SELECT 'all_time' AS collection, * FROM ({WAREHOUSE_SIMILARITY_JOB_SQL})
UNION ALL SELECT 'current', * FROM ({WINDOWED_SIMILARITY_JOB_SQL})"""


def dated_files_similarity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the standard period's CSV files, validate their lines and score the valid rows."""
    ingested = IngestedExports(spark, new_scratch_path(spark, "ingested"))
    target = PublishedFolder(spark, new_scratch_path(spark, "scores"))
    lines = load(spark, data_dir, "export_lines")
    run_dated_files_job(
        lines, DAILY_PREFIX, PERIOD, ingested, target, standard_rules(spark, data_dir)
    )
    return target.read()


_PERIOD_FILES_SQL = f"""
FROM ({INGEST_CSV_EXPORTS_SQL}) SEMI JOIN ({PERIOD_DAYS_SQL})
ON starts_with(path, '{DAILY_PREFIX}/transactions/' || file_date || '/') WHERE status = 'ok'"""
DATED_FILES_SIMILARITY_JOB_SQL = f"WITH {build_run_cte(_PERIOD_FILES_SQL)} {SCORES_SQL}"


def similarity_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scores in the document schema, with all three fields as strings."""
    return to_documents(wallet_similarity(spark, data_dir))


def export_similarity_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the scores as plain comma-separated lines and read them back."""
    target = ScoreLines(spark, new_scratch_path(spark, "lines"))
    target.replace(wallet_similarity(spark, data_dir))
    return target.read()


EXPORT_SIMILARITY_LINES_SQL = rf"WITH {STANDARD_RUN_CTE} {SCORES_SQL} WHERE NOT regexp_matches(wallet_1 || wallet_2, '[,\r\n]')"


def validate_run_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each requested run's parsed settings, or the name of its first invalid setting."""
    settings = parse_settings(load(spark, data_dir, "run_settings"))
    n_blocked = array_size("blocked").cast("bigint").alias("n_blocked")
    return settings.select(
        "run_id",
        "bad_setting",
        "first_day",
        "last_day",
        n_blocked,
        "weight_percentile",
        "popularity_percentile",
    )


_PARSE_NUMBER_TEMPLATE = r"CASE WHEN regexp_full_match({0}, '-?[0-9]+(\.[0-9]+)?') THEN try_cast({0} AS DOUBLE) END"
_SETTINGS_CTE = f"""
typed AS (
    SELECT *,
           CASE WHEN regexp_full_match(start_date, '[0-9]{{8}}') AND start_date[5:] <> '0000'
                THEN try_strptime(start_date, '%d%m%Y')::DATE END AS last_day,
           CASE WHEN regexp_full_match(dates_range, '[0-9]{{1,4}}') THEN try_cast(dates_range AS INT) END AS n_days,
           {_PARSE_NUMBER_TEMPLATE.format("remove_wallets_percentile")} AS weight_cut,
           {_PARSE_NUMBER_TEMPLATE.format("remove_contracts_percentile")} AS popularity_cut
    FROM run_settings),
judged AS (
    SELECT *, CASE
        WHEN last_day IS NULL THEN 'start_date'
        WHEN coalesce(n_days, 0) = 0 THEN 'dates_range'
        WHEN remove_contracts IS NULL THEN 'remove_contracts'
        WHEN coalesce(remove_wallets_percentile, '') = '' OR weight_cut NOT BETWEEN 0 AND 100
            THEN 'remove_wallets_percentile'
        WHEN coalesce(remove_contracts_percentile, '') = '' OR popularity_cut NOT BETWEEN 0 AND 100
            THEN 'remove_contracts_percentile'
        WHEN coalesce(target_name, '') = '' THEN 'target_name' END AS bad_setting
    FROM typed),
runs AS (
    SELECT run_id, last_day - (n_days - 1) AS first_day, last_day,
           list_distinct([entry FOR entry IN string_split(remove_contracts, ',') IF entry <> '']) AS blocked,
           nullif(weight_cut, 0) AS weight_percentile, nullif(popularity_cut, 0) AS popularity_percentile
    FROM judged WHERE bad_setting IS NULL)"""

VALIDATE_RUN_SETTINGS_SQL = f"""
WITH {_SETTINGS_CTE}
SELECT run_id, bad_setting, first_day, runs.last_day, len(blocked) AS n_blocked,
       weight_percentile, popularity_percentile
FROM judged LEFT JOIN runs USING (run_id)"""


def configured_cleaning_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the transactions with each valid run configuration and report the expected scoring cost."""
    settings = load(spark, data_dir, "run_settings")
    transactions = load(spark, data_dir, "tx_daily")
    return run_configured_cleaning(
        settings, transactions, new_scratch_path(spark, "runs")
    )


# quantile_cont requires a constant quantile, so interpolate each run's percentile from its sorted values.
_RUN_THRESHOLD_TEMPLATE = """
SELECT run_id, sorted[below + 1] + (sorted[ceil(place)::INT + 1] - sorted[below + 1]) * (place - below) AS {0}_threshold
FROM (SELECT *, floor(place)::INT AS below FROM (
    SELECT run_id, list({1} ORDER BY {1}) AS sorted, (count(*) - 1) * ({0}_percentile / 100) AS place
    FROM {2} JOIN runs USING (run_id) GROUP BY run_id, {0}_percentile))"""

CONFIGURED_CLEANING_RUNS_SQL = f"""
WITH {_SETTINGS_CTE},
edges AS (
    SELECT run_id, from_address, to_address, coalesce(sum(tx_count), 0) AS weight
    FROM runs JOIN tx_daily ON date_ BETWEEN first_day AND last_day
    WHERE from_address IS NOT NULL AND to_address IS NOT NULL GROUP BY ALL),
popularity AS (SELECT run_id, to_address, count(*) AS n FROM edges GROUP BY ALL),
cuts AS (
    FROM runs LEFT JOIN ({_RUN_THRESHOLD_TEMPLATE.format("weight", "weight", "edges")}) USING (run_id)
    LEFT JOIN ({_RUN_THRESHOLD_TEMPLATE.format("popularity", "n", "popularity")}) USING (run_id)),
kept AS (
    SELECT run_id, from_address, to_address, count(*) OVER (PARTITION BY run_id, to_address) AS size
    FROM edges JOIN popularity USING (run_id, to_address) JOIN cuts USING (run_id)
    WHERE (weight > weight_threshold OR n > popularity_threshold) IS NOT TRUE
    AND from_address <> to_address AND NOT list_contains(blocked, to_address))
SELECT run_id, (SELECT count(*) FROM edges WHERE edges.run_id = cuts.run_id) AS n_edges,
       weight_threshold, popularity_threshold, count(size) AS n_kept, count(DISTINCT from_address) AS n_wallets,
       count(DISTINCT to_address) AS n_contracts, coalesce(sum(size), 0)::BIGINT AS pair_work
FROM cuts LEFT JOIN kept USING (run_id) GROUP BY cuts.run_id, weight_threshold, popularity_threshold"""


def weekly_similarity_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill weekly similarity scores and return the pairs scored in at least two weeks."""
    transactions = load(spark, data_dir, "tx_daily")
    history = backfill_weeks(
        transactions, standard_rules(spark, data_dir), new_scratch_path(spark, "weeks")
    )
    return find_recurring_pairs(history.read(), min_weeks=2)


WEEKLY_SIMILARITY_HISTORY_SQL = """
WITH edges AS (
    SELECT date_trunc('week', date_)::DATE AS monday, from_address, to_address, coalesce(sum(tx_count), 0) AS weight
    FROM tx_daily WHERE date_ IS NOT NULL AND from_address IS NOT NULL AND to_address IS NOT NULL GROUP BY ALL),
light AS (FROM edges QUALIFY weight <= quantile_cont(weight, 0.99::DOUBLE) OVER (PARTITION BY monday)),
allowed AS (
    FROM (SELECT monday, to_address, count(*) AS n FROM edges GROUP BY ALL)
    QUALIFY n <= quantile_cont(n, 0.99::DOUBLE) OVER (PARTITION BY monday)),
cells AS (
    SELECT monday, from_address AS wallet, to_address, count(*) OVER (PARTITION BY monday, from_address) AS degree
    FROM light JOIN allowed USING (monday, to_address) ANTI JOIN blocked_contracts USING (to_address)
    WHERE from_address <> to_address),
pairs AS (
    SELECT monday, a.wallet AS wallet_1, b.wallet AS wallet_2, count(*) / sqrt(a.degree * b.degree) AS similarity
    FROM cells a JOIN cells b USING (monday, to_address) WHERE a.wallet < b.wallet GROUP BY 1, 2, 3, a.degree, b.degree)
SELECT wallet_1, wallet_2, count(*) AS n_weeks, min(monday) AS first_week, max(monday) AS last_week,
       avg(similarity) AS mean_similarity
FROM pairs GROUP BY ALL HAVING n_weeks >= 2"""
