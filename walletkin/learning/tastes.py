"""A mixture-model recommender based on clusters of contracts used by the same wallets.

Training assigns each contract to a cluster (the ``taste`` column). Each cluster is a distribution over
its contracts, and each wallet is a mixture of the clusters it uses. The model has at most one row per
edge and one per contract, so it needs no pruning. Dense latent factors would require scoring every
wallet against every contract.
"""

import logging
from dataclasses import asdict, astuple, dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, desc, expr, lit, struct

from walletkin.functions.scores import order_by_score_desc
from walletkin.operators.cleaning import CleaningRules, screen
from walletkin.operators.edges import roll_up, drop_null_addresses
from walletkin.operators.groups import with_group_aggregates
from walletkin.operators.joins import (
    Repartitioner,
    make_repartitioner,
    filter_by_keys,
    ungathered,
)
from walletkin.operators.ranking import number_rows, top_k_per_group
from walletkin.operators.recommendations import (
    join_group_candidates,
    join_ranked_candidates,
    get_excluded_contracts,
)
from walletkin.operators.vectors import EncodedVectors, to_incidence
from walletkin.sinks.versioned import VersionedTable
from walletkin.workspace import (
    create_local_table,
    materialize,
    materialize_measured,
    get_row_count,
)

logger = logging.getLogger(__name__)

_CELL_COLUMNS = ["wallet", "contract"]


@dataclass(frozen=True)
class PreferenceModel:
    """Per-wallet mixture weights and per-cluster contract probabilities.

    ``mixtures`` has columns ``wallet``, ``taste``, ``share``; ``tastes`` has ``taste``, ``contract``, ``chance``.
    """

    mixtures: DataFrame
    tastes: DataFrame

    def predict(
        self, seen: DataFrame, k: int, partition_by_wallet: Repartitioner = ungathered
    ) -> DataFrame:
        """Return the next-interaction probability (``score``) for wallet-contract pairs not in ``seen``.

        Contracts outranked by ``k`` others in the same cluster are pruned, which cannot affect the top ``k``.
        If ``partition_by_wallet`` comes from ``make_repartitioner``, ranking needs no additional shuffle.
        """
        mixtures, clusters = (
            df.withColumnRenamed("taste", "group")
            for df in (self.mixtures, self.tastes)
        )
        candidates = join_group_candidates(
            mixtures, clusters, [desc("chance"), "contract"], seen, k
        )
        return _exclude_seen(
            candidates.selectExpr(*_CELL_COLUMNS, "share * chance AS score"),
            "score",
            seen,
            partition_by_wallet,
        )


@dataclass(frozen=True)
class RecommenderMetrics:
    """Hit counts on held-out interactions for the model and the popularity baseline."""

    n_targets: int
    model_hits: int
    popularity_hits: int


def fit_preference_model(
    vectors: EncodedVectors, n_iterations: int = 3
) -> PreferenceModel:
    """Fit the model by alternating label propagation between wallets and contracts.

    Each contract starts in its own cluster. In each iteration, wallets vote for their dominant cluster
    and contracts join the one with the most votes, merging small clusters into larger ones.
    """
    incidence = vectors.rows
    contract_labels = vectors.contracts().selectExpr("contract", "contract AS taste")
    partition_by_wallet = make_repartitioner(
        "wallet", vectors.n_rows, vectors.max_degree
    )
    partition_by_contract = make_repartitioner(
        "contract", vectors.n_rows, vectors.max_popularity
    )
    for _ in range(n_iterations):
        wallet_labels = _plurality_vote(
            partition_by_wallet(incidence.join(contract_labels, "contract")),
            "wallet",
            F.sum("popularity"),
        )
        contract_labels = _plurality_vote(
            partition_by_contract(incidence.join(wallet_labels, "wallet")),
            "contract",
            count("*"),
        )
    interactions = partition_by_wallet(incidence.join(contract_labels, "contract"))
    mixtures = interactions.groupBy("wallet", "taste").agg(
        expr("count(*) / max(degree) AS share")
    )
    contracts = vectors.contracts().join(contract_labels, "contract")
    totals = with_group_aggregates(
        contracts, ["taste"], vectors.n_rows, uses=F.sum("popularity")
    )
    clusters = totals.selectExpr("taste", "contract", "popularity / uses AS chance")
    return PreferenceModel(materialize(mixtures), materialize(clusters))


def _plurality_vote(df: DataFrame, key: str, vote_agg: Column) -> DataFrame:
    vote_totals = df.groupBy(key, "taste").agg(vote_agg.alias("votes"))
    return materialize(
        vote_totals.groupBy(key).agg(
            F.max(struct("votes", "taste"))["taste"].alias("taste")
        )
    )


def train_and_recommend(
    transactions: DataFrame,
    rules: CleaningRules,
    test_from: date,
    root: str,
    k: int = 10,
) -> tuple[DataFrame, RecommenderMetrics]:
    """Train on data before ``test_from`` and recommend ``k`` unseen contracts per wallet, ranked by ``rank_no``.

    Wallets with too few predictions fall back to the most popular contracts, with ``learnt`` set to false.
    The model is saved under ``root``, along with test-set hit counts for it and the popularity baseline.
    """
    spark = transactions.sparkSession
    profiled_edges = screen(
        roll_up(transactions.filter(col("date_") < test_from)), rules
    )
    vectors = profiled_edges.numbered_vectors()
    model = fit_preference_model(vectors)
    VersionedTable(spark, f"{root}/mixtures").replace(
        vectors.with_addresses(model.mixtures, "wallet")
    )
    VersionedTable(spark, f"{root}/tastes").replace(
        vectors.with_addresses(model.tastes, "contract")
    )

    seen = materialize(get_excluded_contracts(profiled_edges, vectors))
    candidate_limits = seen.groupBy("wallet").agg((count("*") + k).alias("depth"))
    candidate_limits, stats = materialize_measured(
        candidate_limits, deepest="coalesce(max(depth), 0)"
    )
    n_candidates = k * (
        get_row_count(model.mixtures) + vectors.n_wallets
    ) + 2 * get_row_count(seen)
    partition_by_wallet = make_repartitioner(
        "wallet", n_candidates, (k + 2) * stats["deepest"]
    )
    baseline = materialize(
        _most_popular_unseen(vectors, seen, candidate_limits, k, partition_by_wallet)
    )
    fallback_scores = baseline.selectExpr(*_CELL_COLUMNS, "double(-rank_no) AS score")
    scores = model.predict(seen, k, partition_by_wallet).union(
        partition_by_wallet(fallback_scores)
    )
    scores = scores.groupBy(*_CELL_COLUMNS).agg(F.max("score").alias("score"))
    top_k = materialize(
        top_k_per_group(scores, ["wallet"], order_by_score_desc("score", "contract"), k)
    )

    test_df = to_incidence(
        drop_null_addresses(transactions.filter(col("date_") >= test_from))
    )
    metrics = _count_hits(
        vectors.with_numbers(test_df).distinct().join(seen, _CELL_COLUMNS, "left_anti"),
        top_k,
        baseline,
    )
    report = create_local_table(
        spark,
        [astuple(metrics)],
        "n_targets bigint, model_hits bigint, popularity_hits bigint",
    )
    VersionedTable(spark, f"{root}/quality").replace(report)
    logger.info("recommender quality: %s", asdict(metrics))
    recommendations = top_k.selectExpr(
        "wallet", "rank_no", "contract", "score > 0 AS learnt"
    )
    return vectors.with_addresses(recommendations, *_CELL_COLUMNS), metrics


def _most_popular_unseen(
    vectors: EncodedVectors,
    seen: DataFrame,
    candidate_limits: DataFrame,
    k: int,
    partition_by_wallet: Repartitioner,
) -> DataFrame:
    ranked = number_rows(
        vectors.contracts().drop("address"), [desc("popularity"), "contract"], "place"
    )
    candidates = _exclude_seen(
        join_ranked_candidates(candidate_limits, ranked.drop("popularity")),
        "place",
        seen,
        partition_by_wallet,
    )
    return top_k_per_group(candidates, ["wallet"], ["place"], k).drop("place")


def _exclude_seen(
    candidates: DataFrame,
    value_col: str,
    seen: DataFrame,
    partition_by_wallet: Repartitioner,
) -> DataFrame:
    """Return the distinct ``candidates`` not in ``seen``. Unlike an anti join, this preserves wallet partitioning."""
    exclusions = seen.select(*_CELL_COLUMNS, lit(None), lit(True))
    flagged = partition_by_wallet(
        candidates.select(
            *_CELL_COLUMNS, value_col, lit(False).alias("is_known")
        ).union(exclusions)
    )
    merged = flagged.groupBy(*_CELL_COLUMNS).agg(
        F.max(value_col).alias(value_col), bool_or("is_known").alias("is_known")
    )
    return merged.filter("NOT is_known").drop("is_known")


def _count_hits(
    targets: DataFrame, recommendations: DataFrame, baseline: DataFrame
) -> RecommenderMetrics:
    targets = materialize(targets)
    hits = [filter_by_keys(df, targets).count() for df in (recommendations, baseline)]
    return RecommenderMetrics(get_row_count(targets), *hits)
