"""Supervised bot classification based on wallet activity features."""

import logging
from dataclasses import asdict, astuple, dataclass
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    coalesce,
    col,
    count_distinct,
    count_if,
    datediff,
    exp,
    expm1,
    greatest,
    lit,
    log1p,
    when,
)

from walletkin.functions.times import start_of_day
from walletkin.sinks.versioned import VersionedTable
from walletkin.workspace import create_local_table, materialize_measured

logger = logging.getLogger(__name__)

FEATURES = [
    "n_rows",
    "n_contracts",
    "n_days",
    "day_span",
    "total_count",
    "max_count",
    "typical_count",
]
_INTERCEPT = "intercept"


@dataclass(frozen=True)
class BotModel:
    """Logistic regression weights for the log-transformed ``FEATURES``, plus the intercept."""

    weights: dict[str, float]

    def score(self) -> Column:
        """Return the bot probability column for the output of ``build_activity_features``."""
        margin = sum(
            (self.weights[name] * log1p(name) for name in FEATURES),
            lit(self.weights[_INTERCEPT]),
        )
        return 1 / (1 + exp(-margin))

    def save(self, spark: SparkSession, root: str) -> None:
        terms = create_local_table(
            spark, list(self.weights.items()), "term string, weight double"
        )
        VersionedTable(spark, root).replace(terms)

    @classmethod
    def load(cls, spark: SparkSession, root: str) -> "BotModel":
        return cls(dict(VersionedTable(spark, root).read().take(len(FEATURES) + 1)))


@dataclass(frozen=True)
class BotModelMetrics:
    """Split sizes and test-set ROC AUC. ``auc`` is ``None`` unless the test set contains both classes."""

    n_train: int
    n_test: int
    n_test_bots: int
    auc: float | None


def build_activity_features(transactions: DataFrame) -> DataFrame:
    """Compute ``FEATURES`` for each ``wallet``, treating null and negative counts as 0."""
    count = greatest(col("tx_count"), lit(0)).cast("double")
    wallets = transactions.filter(col("from_address").isNotNull()).groupBy(
        col("from_address").alias("wallet")
    )
    return wallets.agg(
        F.count("*").alias("n_rows"),
        count_distinct("to_address").alias("n_contracts"),
        count_distinct("date_").alias("n_days"),
        coalesce(datediff(F.max("date_"), F.min("date_")), lit(0)).alias("day_span"),
        F.sum(count).alias("total_count"),
        F.max(count).alias("max_count"),
        expm1(avg(log1p(count))).alias("typical_count"),
    )


def aggregate_and_split_labels(labels: DataFrame, test_from: date) -> DataFrame:
    """Mark each ``wallet`` as a bot if any label is positive, and assign its ``split`` by earliest label time."""
    labels_by_wallet = labels.dropna(subset=["address", "is_bot"]).groupBy(
        col("address").alias("wallet")
    )
    split = when(F.min("labelled_at") < start_of_day(test_from), "train").otherwise(
        "test"
    )
    return labels_by_wallet.agg(bool_or("is_bot").alias("is_bot"), split.alias("split"))


def classify_bots(
    transactions: DataFrame, labels: DataFrame, test_from: date, root: str
) -> tuple[DataFrame, BotModelMetrics]:
    """Train on wallets first labelled before ``test_from`` and assign every wallet a ``split`` and ``bot_score``.

    The model is saved to ``<root>/model`` and its test-set metrics to ``<root>/quality``.
    """
    spark = transactions.sparkSession
    in_train = col("split") == "train"
    in_test = col("split") == "test"
    is_bot = col("is_bot")
    labelled = build_activity_features(transactions).join(
        aggregate_and_split_labels(labels, test_from), "wallet", "left"
    )
    wallets, sizes = materialize_measured(
        labelled.fillna("unlabelled", "split"),
        train=count_if(in_train),
        train_bots=count_if(in_train & is_bot),
        test=count_if(in_test),
        test_bots=count_if(in_test & is_bot),
    )
    if 0 < sizes["train_bots"] < sizes["train"]:
        model = _fit_bot_model(wallets.filter(in_train))
    else:
        logger.warning(
            "training needs both bots and other wallets; every wallet scores 0.5"
        )
        model = BotModel(dict.fromkeys([*FEATURES, _INTERCEPT], 0.0))
    model.save(spark, f"{root}/model")

    scored = wallets.withColumn("bot_score", model.score())
    auc = (
        _area_under_roc(scored.filter(in_test))
        if 0 < sizes["test_bots"] < sizes["test"]
        else None
    )
    metrics = BotModelMetrics(sizes["train"], sizes["test"], sizes["test_bots"], auc)
    report = create_local_table(
        spark,
        [astuple(metrics)],
        "n_train bigint, n_test bigint, n_test_bots bigint, auc double",
    )
    VersionedTable(spark, f"{root}/quality").replace(report)
    logger.info("bot model quality: %s", asdict(metrics))
    return scored.select("wallet", "split", "bot_score"), metrics


def _fit_bot_model(train_df: DataFrame) -> BotModel:
    features = array_to_vector(array(*map(log1p, FEATURES))).alias("features")
    examples = train_df.select(features, col("is_bot").cast("double").alias("label"))
    model = LogisticRegression(regParam=0.01, maxIter=50, tol=1e-4).fit(examples)
    return BotModel(
        {
            **dict(zip(FEATURES, map(float, model.coefficients))),
            _INTERCEPT: model.intercept,
        }
    )


def _area_under_roc(scored: DataFrame) -> float:
    labelled = scored.select("bot_score", col("is_bot").cast("double").alias("label"))
    return BinaryClassificationEvaluator(rawPredictionCol="bot_score").evaluate(
        labelled
    )
