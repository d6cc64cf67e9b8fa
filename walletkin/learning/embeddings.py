"""Low-dimensional embeddings whose dot products approximate similarity, to avoid storing pairwise scores."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, expr, lit, sqrt, xxhash64

from walletkin.workspace import materialize

_HASH_BITS = 64


def embed_wallets(
    incidence: DataFrame, dimensions: int = 32, n_iterations: int = 1
) -> DataFrame:
    """Compute a unit-norm ``embedding`` per ``wallet`` from distinct (``wallet``, ``contract``) rows.

    Contracts are initialized with random signs from their address hashes, and each wallet is the sum of
    its contracts. This random projection preserves cosine similarity on average. Each iteration then
    updates contracts from their wallets and wallets from their contracts. That is one step of power
    iteration on the similarity matrix, and moves related wallets closer (Chen et al., CIKM 2019).
    The cost is linear in the number of edges.
    """
    incidence = materialize(incidence)
    dim_cols = [f"x{i}" for i in range(dimensions)]
    wallets = _normalized_sums(
        _with_random_signs(incidence, dim_cols), "wallet", dim_cols
    )
    for _ in range(n_iterations):
        scaled_cols = [(col(name) / sqrt("size")).alias(name) for name in dim_cols]
        contracts = _normalized_sums(
            incidence.join(materialize(wallets), "wallet").select(
                "contract", *scaled_cols
            ),
            "contract",
            dim_cols,
        )
        wallets = _normalized_sums(
            incidence.join(materialize(contracts), "contract"), "wallet", dim_cols
        )
    return wallets.select(
        "wallet", array(*dim_cols).cast("array<double>").alias("embedding")
    )


def _with_random_signs(incidence: DataFrame, dim_cols: list[str]) -> DataFrame:
    """Generate -1 or 1 for each dimension, using one bit of the contract's hashes per dimension."""
    bit_positions = [divmod(i, _HASH_BITS) for i in range(len(dim_cols))]
    hashed = incidence.withColumns(
        {
            f"hash_{word}": xxhash64(lit(word), "contract")
            for word, bit in bit_positions
            if not bit
        }
    )
    signs = [
        f"if(getbit(hash_{word}, {bit}) = 1, 1D, -1D) AS {name}"
        for name, (word, bit) in zip(dim_cols, bit_positions)
    ]
    return hashed.selectExpr("wallet", *signs)


def _normalized_sums(df: DataFrame, key: str, dim_cols: list[str]) -> DataFrame:
    """Return the row count (``size``) and L2-normalized sum per key. Zero sums become a constant unit vector."""
    sum_exprs = [expr(f"sum({name}) AS {name}") for name in dim_cols]
    sums = df.groupBy(key).agg(count("*").alias("size"), *sum_exprs)
    norm = expr(
        "nullif(sqrt(" + " + ".join(f"{name} * {name}" for name in dim_cols) + "), 0)"
    )
    normalized_exprs = [
        f"float(coalesce({name} / length, sqrt(1 / {len(dim_cols)}))) AS {name}"
        for name in dim_cols
    ]
    return sums.withColumn("length", norm).selectExpr(key, "size", *normalized_exprs)
