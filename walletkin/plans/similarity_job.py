"""Main job: aggregate transactions into edges, remove noise, score all wallet pairs and publish the results."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import expr

from walletkin.functions.addresses import AddressPacking
from walletkin.operators.cleaning import CleaningRules, screen
from walletkin.operators.edges import EDGE_KEY, filter_by_period, roll_up
from walletkin.operators.reports import get_most_popular
from walletkin.operators.similarity import PAIR_KEY, similarity_matrix
from walletkin.period import Period
from walletkin.sinks.targets import Target
from walletkin.workspace import scratch_scope

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class RunReport:
    """Cleaning thresholds and output metrics for a run. ``top_contracts`` counts wallets before cleaning."""

    weight_threshold: float | None
    popularity_threshold: float | None
    top_contracts: list[tuple[str, int]]
    n_wallets: int
    n_contracts: int
    n_pairs: int


def run_similarity_job(
    transactions: DataFrame,
    target: Target,
    rules: CleaningRules = CleaningRules(),
    period: Period | None = None,
) -> RunReport:
    """Overwrite ``target`` with similarity scores for ``transactions``, optionally filtered to ``period``.

    ``transactions`` must have ``from_address``, ``to_address``, ``tx_count`` and, if a period is given,
    ``date_``. Use ``walletkin.sources`` to map other sources to this schema. Write errors are propagated.
    """
    spark = transactions.sparkSession
    packing = AddressPacking.of(transactions, *EDGE_KEY)
    with scratch_scope(spark):
        edges = roll_up(packing.pack(filter_by_period(transactions, period), *EDGE_KEY))
        profile = screen(edges, rules.packed(spark, packing))
        observation = Observation()
        metrics = expr("count(*) AS pairs"), expr(
            "count_if(wallet_1 = wallet_2) AS wallets"
        )
        target.replace(
            packing.unpack(similarity_matrix(profile.vectors()), *PAIR_KEY).observe(
                observation, *metrics
            )
        )
        top_contracts = get_most_popular(
            packing.unpack(profile.popularity, "to_address")
        )
        report = RunReport(
            weight_threshold=profile.weight_threshold,
            popularity_threshold=profile.popularity_threshold,
            top_contracts=[
                (row.to_address, row.n_wallets) for row in top_contracts.collect()
            ],
            n_wallets=observation.get["wallets"],
            n_contracts=profile.kept_contracts().count(),
            n_pairs=observation.get["pairs"],
        )
    logger.info("published %s", report)
    return report
