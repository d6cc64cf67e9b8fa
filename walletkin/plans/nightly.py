"""Nightly job: compact hourly batches into daily counts, score the trailing window and publish."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from walletkin.functions.times import start_of_day
from walletkin.operators.cleaning import CleaningRules
from walletkin.period import Period
from walletkin.plans.daily_store import DailyStore
from walletkin.plans.similarity_job import RunReport, run_similarity_job
from walletkin.sinks.targets import Target


def run_nightly_job(
    feed: DataFrame,
    store: DailyStore,
    target: Target,
    rules: CleaningRules,
    last_day: date | str,
    n_days: int = 30,
) -> RunReport:
    """Compact ``feed`` batches delivered by the end of ``last_day`` into ``store`` and publish the period's scores.

    The job is idempotent: transactions already counted in the store are skipped, so it is safe to rerun
    after a failed or successful run. Only the period's daily partitions are read for scoring.
    """
    period = Period.ending(last_day, n_days)
    store.compact(
        feed.filter(
            col("batch_hour") <= start_of_day(period.last_day + timedelta(days=1))
        )
    )
    return run_similarity_job(store.days.read(period.days()), target, rules)
