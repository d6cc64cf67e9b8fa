"""Temperature-based sampling of data sources.

A source's weight is its token share raised to an exponent and normalised: 1 preserves the original
distribution and 0 makes it uniform. The weight determines the source's token budget. Documents are
hashed into blocks, the blocks are reshuffled every epoch, and sampling stops at the budget.
"""

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, expr, lit, regexp_count, struct, xxhash64

from walletkin.llm.frames import pack_row, unpack_row, with_exclusive_prefix_sum
from walletkin.workspace import materialize

_BISECTION_STEPS = 50
_READ_ORDER = ["epoch", "turn", "key"]


@dataclass(frozen=True)
class MixSettings:
    """Settings for source reweighting and the sampling budget.

    ``evenness`` interpolates the target entropy between that of the original distribution (0) and the
    uniform distribution (1). Reweighting stops short of the target if a source would exceed
    ``max_epochs``. ``token_budget`` defaults to the corpus size. ``token_column`` names a column of
    token counts; if unset, whitespace-separated words are counted instead.
    """

    evenness: float = 0.75
    max_epochs: float = 4.0
    token_budget: int | None = None
    token_column: str | None = None
    block_tokens: int = 1 << 14
    seed: int = 0

    def __post_init__(self):
        if not 0 <= self.evenness <= 1:
            raise ValueError("evenness must be from 0 to 1")
        if (
            self.max_epochs <= 0
            or self.block_tokens < 1
            or (self.token_budget is not None and self.token_budget < 1)
        ):
            raise ValueError(
                "max_epochs, block_tokens and token_budget must be positive"
            )


def solve_exponent(
    size_histogram: Mapping[int, int], budget: int, settings: MixSettings
) -> float:
    """Solve for the sampling exponent. ``size_histogram`` maps token count to the number of sources of that size."""
    tokens, n_sources = np.array(sorted(size_histogram.items()), float).T

    def compute_weights(exponent: float) -> np.ndarray:
        return tokens**exponent / (n_sources @ tokens**exponent)

    def compute_entropy(exponent: float) -> float:
        return -(
            n_sources @ (compute_weights(exponent) * np.log(compute_weights(exponent)))
        )

    def within_epoch_limit(exponent: float) -> bool:
        return (
            compute_weights(exponent) * budget / tokens
        ).max() <= settings.max_epochs * (1 + 1e-12)

    if not within_epoch_limit(1.0):
        raise ValueError(
            f"{budget} tokens cannot be drawn in {settings.max_epochs} epochs"
        )
    target_entropy = compute_entropy(1.0) + settings.evenness * (
        compute_entropy(0.0) - compute_entropy(1.0)
    )
    return _bisect_min(
        lambda exponent: compute_entropy(exponent) <= target_entropy
        and within_epoch_limit(exponent)
    )


def _bisect_min(predicate: Callable[[float], bool]) -> float:
    """Find the smallest value in [0, 1] that satisfies a monotonic predicate, using bisection."""
    low, high = 0.0, 1.0
    for _ in range(_BISECTION_STEPS):
        middle = (low + high) / 2
        low, high = (low, middle) if predicate(middle) else (middle, high)
    return high


def build_mix_schedule(
    docs: DataFrame, settings: MixSettings = MixSettings()
) -> DataFrame:
    """Build the sampling schedule, with one row for each time a document is sampled.

    Columns include ``doc_id``, ``source``, ``epoch``, ``block``, ``n_tokens``, the ``token_offset`` in
    the source's stream, the source's ``weight`` and ``budget``, and the ``exponent``. Sorting by
    ``progress`` (0 to 1) interleaves the sources proportionally. A document of any length is sampled
    if it starts within the budget, so a source can exceed its budget by less than one document.

    Rows with a null source are grouped as one source. Rows with no tokens, such as null or empty text,
    are skipped; if all rows are skipped, the result is empty. Duplicate rows are sampled together at
    the same offset. A null id is treated like any other id.
    """
    schedule, _ = _build_schedule(docs, settings)
    position_exprs = [
        "epoch",
        "block",
        "n_tokens",
        "token_offset",
        "token_offset / budget AS progress",
    ]
    return schedule.selectExpr(
        "doc_id", "origin.source", *position_exprs, "weight", "budget", "exponent"
    )


def mix_documents(docs: DataFrame, settings: MixSettings = MixSettings()) -> DataFrame:
    """Return each row of ``docs`` unchanged, once for each time ``build_mix_schedule`` samples it.

    Rows are filtered against their source's last scheduled position, avoiding a join to the full schedule.
    """
    schedule, plan = _build_schedule(docs, settings)
    cutoffs = schedule.groupBy("origin").agg(
        F.max(struct(*_READ_ORDER)).alias("last_visit")
    )
    packed_docs = pack_row(
        docs.filter(_has_tokens(settings)), *_source_and_hash_columns(settings)
    )
    candidates = _explode_epochs(
        packed_docs, materialize(plan.join(cutoffs, "origin")), settings
    )
    return unpack_row(candidates.filter(struct(*_READ_ORDER) <= col("last_visit")))


def _source_and_hash_columns(settings: MixSettings) -> list[Column]:
    """Return the source as a struct (a null-safe join key) and a document hash for block assignment and ordering."""
    return [
        struct("source").alias("origin"),
        xxhash64(lit(settings.seed), "doc_id", "text").alias("key"),
    ]


def _n_tokens(settings: MixSettings) -> Column:
    return (
        col(settings.token_column)
        if settings.token_column
        else regexp_count("text", lit(r"\S+"))
    )


def _has_tokens(settings: MixSettings) -> Column:
    return (
        col(settings.token_column) > 0
        if settings.token_column
        else col("text").rlike(r"\S")
    )


def _build_schedule(
    docs: DataFrame, settings: MixSettings
) -> tuple[DataFrame, DataFrame]:
    n_tokens = _n_tokens(settings).cast("long").alias("n_tokens")
    doc_sizes = materialize(
        docs.filter(_has_tokens(settings)).select(
            "doc_id", *_source_and_hash_columns(settings), n_tokens
        )
    )
    plan = _plan_sources(
        materialize(
            doc_sizes.groupBy("origin").agg(F.sum("n_tokens").alias("source_tokens"))
        ),
        settings,
    )
    schedule = _explode_epochs(doc_sizes, plan, settings)
    schedule = with_exclusive_prefix_sum(
        schedule, ["origin", "epoch"], ["turn", "key"], col("n_tokens"), "before"
    )
    schedule = schedule.withColumn(
        "token_offset", expr("epoch * source_tokens + before")
    )
    return schedule.filter("token_offset < budget"), plan


def _plan_sources(sources: DataFrame, settings: MixSettings) -> DataFrame:
    """Compute each source's weight, token budget, epoch count and block count."""
    # Safe to collect: n tokens in total allow at most sqrt(2 n) distinct sizes, regardless of the source count.
    size_histogram = dict(sources.groupBy("source_tokens").count().collect())
    budget = settings.token_budget or sum(
        tokens * n_sources for tokens, n_sources in size_histogram.items()
    )
    exponent = (
        solve_exponent(size_histogram, budget, settings) if size_histogram else 1.0
    )
    normaliser = math.fsum(
        tokens**exponent * n_sources for tokens, n_sources in size_histogram.items()
    )
    return (
        sources.withColumns(
            {
                "exponent": lit(exponent),
                "weight": F.pow("source_tokens", exponent) / normaliser,
            }
        )
        .withColumn("budget", F.round(col("weight") * budget).cast("long"))
        .withColumn("n_epochs", ceil(col("budget") / col("source_tokens")))
        .withColumn("n_blocks", ceil(col("source_tokens") / settings.block_tokens))
        .filter("budget > 0")
    )


def _explode_epochs(
    docs: DataFrame, plan: DataFrame, settings: MixSettings
) -> DataFrame:
    """Emit each row once per full or partial ``epoch``. ``turn`` is the sort key of its ``block`` in that epoch."""
    exploded = docs.join(plan, "origin").selectExpr(
        "*",
        "pmod(key, n_blocks) AS block",
        "explode(sequence(0, n_epochs - 1)) AS epoch",
    )
    return exploded.withColumn(
        "turn", xxhash64(lit(settings.seed), "origin", "epoch", "block")
    )
