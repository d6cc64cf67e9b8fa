"""Association rules of the form "wallets that use contracts A and B also use contract C"."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, stack

from walletkin.operators.joins import distinct_keys, self_join, tiled_join
from walletkin.operators.vectors import EncodedVectors, is_wide
from walletkin.workspace import materialize, get_row_count


def mine_association_rules(
    vectors: EncodedVectors, min_wallets: int, min_confidence: float
) -> DataFrame:
    """Mine association rules with antecedents ``given_1 < given_2`` and consequent ``implied``.

    Each rule includes its support count (``n_wallets``), ``confidence`` and ``lift``. Following Apriori
    (Agrawal and Srikant, VLDB 1994), candidate triples are generated only from frequent pairs, and
    candidate pairs only from frequent contracts.
    """
    frequent_items = vectors.rows.filter(
        (col("popularity") >= min_wallets) & (col("degree") > 1)
    )
    wallet_pairs = _extend_itemsets(
        frequent_items.selectExpr("wallet", "degree", "contract AS last"),
        [],
        vectors,
        min_wallets,
    )
    wallet_pairs = wallet_pairs.toDF("wallet", "degree", "first", "last")
    frequent_pairs = materialize(
        _find_frequent_itemsets(wallet_pairs, ["first", "last"], min_wallets)
    )
    wallet_triples = _extend_itemsets(
        wallet_pairs.join(frequent_pairs, ["first", "last"], "left_semi"),
        ["first"],
        vectors,
        min_wallets,
    )
    frequent_triples = _find_frequent_itemsets(
        wallet_triples, ["first", "last_1", "last_2"], min_wallets
    )

    permutations = [
        ("first", "last_1", "last_2"),
        ("first", "last_2", "last_1"),
        ("last_1", "last_2", "first"),
    ]
    candidate_rules = stack(
        lit(len(permutations)),
        *[name for permutation in permutations for name in permutation]
    )
    rules = (
        frequent_triples.select(
            candidate_rules.alias("given_1", "given_2", "implied"), "n_wallets"
        )
        .join(
            frequent_pairs.toDF("given_1", "given_2", "n_given"), ["given_1", "given_2"]
        )
        .withColumn("confidence", col("n_wallets") / col("n_given"))
        .filter(col("confidence") >= min_confidence)
        .join(
            vectors.contracts().select(col("contract").alias("implied"), "popularity"),
            "implied",
        )
        .withColumn("lift", col("confidence") * vectors.n_wallets / col("popularity"))
        .select("given_1", "given_2", "implied", "n_wallets", "confidence", "lift")
    )
    return vectors.with_addresses(rules, "given_1", "given_2", "implied")


def _extend_itemsets(
    itemsets: DataFrame, prefix: list[str], vectors: EncodedVectors, min_wallets: int
) -> DataFrame:
    """Join each wallet's itemsets that differ only in ``last`` into ``prefix`` plus ``last_1 < last_2``.

    Avoids a full self-join for wide (high-degree) wallets. A frequent itemset either occurs in a narrow
    wallet, making it a candidate to look up in the wide wallets, or is built from itemsets that are
    frequent among wide wallets alone.
    """
    itemsets, wallet_cols, extended_cols = (
        materialize(itemsets),
        ["wallet", "degree"],
        [*prefix, "last_1", "last_2"],
    )

    def generate_candidates(df: DataFrame) -> DataFrame:
        joined = self_join(
            df, [*wallet_cols, *prefix], get_row_count(itemsets), vectors.max_degree
        )
        return joined.filter("last_1 < last_2").select(*wallet_cols, *extended_cols)

    narrow_candidates = generate_candidates(itemsets.filter(~is_wide()))
    if not vectors.has_wide_wallets:
        return narrow_candidates
    wide_itemsets = itemsets.filter(is_wide())
    partial_matches = tiled_join(
        distinct_keys(narrow_candidates, *extended_cols),
        wide_itemsets.withColumnRenamed("last", "last_1"),
        extended_cols[:-1],
    )
    full_matches = partial_matches.join(
        wide_itemsets.withColumnRenamed("last", "last_2"),
        ["wallet", *prefix, "last_2"],
        "left_semi",
    )
    frequent_wide_itemsets = wide_itemsets.join(
        materialize(
            _find_frequent_itemsets(wide_itemsets, [*prefix, "last"], min_wallets)
        ),
        [*prefix, "last"],
        "left_semi",
    )
    return narrow_candidates.union(
        full_matches.select(*wallet_cols, *extended_cols)
        .union(generate_candidates(frequent_wide_itemsets))
        .distinct()
    )


def _find_frequent_itemsets(
    itemsets: DataFrame, item_cols: list[str], min_wallets: int
) -> DataFrame:
    support = itemsets.groupBy(*item_cols).agg(count("*").alias("n_wallets"))
    return support.filter(col("n_wallets") >= min_wallets)
