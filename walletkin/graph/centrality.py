"""PageRank on the similarity graph, without building that graph."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg

from walletkin.operators.groups import with_group_aggregates
from walletkin.operators.joins import fits_one_task
from walletkin.operators.vectors import EncodedVectors
from walletkin.workspace import materialize, materialize_measured, release

_ITERATIONS_PER_CHECK = 3
_CELL_COLUMNS = ["wallet", "contract", "degree"]


def centrality(
    vectors: EncodedVectors, damping: float = 0.85, tolerance: float = 0.009
) -> DataFrame:
    """The ``centrality`` of each wallet with a neighbour, within ``tolerance`` of its true value.

    A wallet's value is ``1 - damping`` plus ``damping`` times what it receives when all wallets
    divide their values among their neighbours in proportion to similarity.

    Chebyshev acceleration needs about a third of the passes of plain iteration. The loop ends on a
    proof rather than a guess: if no wallet's equation is off by more than ``tolerance * (1 -
    damping)``, no value is off by more than ``tolerance`` of itself.
    """
    if not (0 <= damping < 1 and tolerance > 1e-9):
        raise ValueError(
            "damping must be from 0 to below 1, and the tolerance above 1e-9"
        )
    shared = vectors.rows.filter("popularity > 1").drop("popularity")
    rows = _multiply_by_similarity(
        shared.selectExpr("*", "1 / sqrt(degree) AS sent"),
        vectors,
        first=F.min("contract"),
    )
    # A wallet's strength and values travel on its first row alone. Its other rows carry only what it sends.
    rows = materialize(
        rows.selectExpr(
            *_CELL_COLUMNS,
            "received",
            "if(contract = first, received, NULL) AS strength",
        )
    )
    # Without damping the values would be proportional to the strengths, which makes a good start.
    [mean_strength] = rows.agg(avg("strength")).first()
    start = f"(1 - {damping}D + {damping}D * received / {mean_strength or 1}D)"
    sent = f"{start} / received / sqrt(degree) AS sent"
    rows = rows.selectExpr(
        *_CELL_COLUMNS, "strength", sent, *_first_row_exprs(value=start, previous=start)
    )
    # Passes are chained in one job only if each reads its input once.
    can_chain = fits_one_task(max(vectors.max_degree, vectors.max_popularity))
    stored = []
    for done, momentum in enumerate(_chebyshev_weights(damping), start=1):
        target = f"(1 - {damping}D + {damping}D * received)"
        value = f"({momentum}D * {target} + (1 - {momentum}D) * own_previous)"
        rows = _multiply_by_similarity(
            rows,
            vectors,
            own_strength=F.max("strength"),
            own_previous=F.max("previous"),
        )
        rows = rows.selectExpr(
            *_CELL_COLUMNS,
            "strength",
            f"{value} / own_strength / sqrt(degree) AS sent",
            *_first_row_exprs(value=value, previous="value", centrality=target),
        )
        is_tested = done % _ITERATIONS_PER_CHECK == 0
        if is_tested or not can_chain:
            rows, measured = materialize_measured(
                rows, residual="coalesce(max(abs(centrality - previous)), 0)"
            )
            release(*stored)
            stored = [rows]
            if is_tested and measured["residual"] <= tolerance * (1 - damping):
                values = rows.filter("strength IS NOT NULL").select(
                    "wallet", "centrality"
                )
                return vectors.with_addresses(values, "wallet")


def _chebyshev_weights(radius: float) -> Iterator[float]:
    yield 1.0
    weight = 2.0
    while True:
        weight = 1 / (1 - radius**2 * weight / 4)
        yield weight


def _first_row_exprs(**values: str) -> list[str]:
    return [
        f"if(strength IS NULL, NULL, {value}) AS {name}"
        for name, value in values.items()
    ]


def _multiply_by_similarity(
    rows: DataFrame, vectors: EncodedVectors, **per_wallet: Column
) -> DataFrame:
    """Add to each wallet's rows what it ``received``: the sum of ``similarity * value`` over the others.

    Rows hold ``value / sqrt(degree)`` as ``sent``, and ``per_wallet`` adds further aggregates. The sum
    passes through the contracts, so it costs one row per edge instead of one per pair.
    """
    pooled = with_group_aggregates(
        rows, ["contract"], vectors.max_popularity, pool=F.sum("sent")
    )
    parts = pooled.selectExpr("*", "(pool - sent) / sqrt(degree) AS part").drop(
        "pool", "sent"
    )
    return with_group_aggregates(
        parts, ["wallet"], vectors.max_degree, received=F.sum("part"), **per_wallet
    )
