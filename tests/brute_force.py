"""Brute-force reference implementations in pure Python, operating on ``{wallet: set of contracts}``."""

import math
import random
from collections import defaultdict
from itertools import product

from tests.comparison import connect
from walletkin.queries.standard import STANDARD_RUN_CTE


def group(pairs) -> dict[object, set]:
    groups = defaultdict(set)
    for key, value in pairs:
        groups[key].add(value)
    return dict(groups)


def invert_sets(sets):
    return group(
        (contract, wallet)
        for wallet, contracts in sets.items()
        for contract in contracts
    )


def cosine_similarity(left: set, right: set) -> float:
    return len(left & right) / math.sqrt(len(left) * len(right))


def scores(sets) -> dict[tuple, float]:
    """Return the cosine similarity of every ordered wallet pair that shares a contract."""
    pairs = {
        pair
        for wallets in invert_sets(sets).values()
        for pair in product(wallets, repeat=2)
    }
    return {(u, v): cosine_similarity(sets[u], sets[v]) for u, v in pairs}


def score_rows(sets) -> list[tuple]:
    return [(*pair, score) for pair, score in scores(sets).items()]


def links(sets, threshold: float = 0.0) -> dict[object, set]:
    return group(
        (u, v)
        for (u, v), score in scores(sets).items()
        if u != v and score >= threshold - 1e-12
    )


def best(score_by_key: dict, k: int) -> list[tuple]:
    """Return the top ``k`` entries as ``(key, rank, score)``, ordered by descending score and then by key."""
    ranked = sorted(score_by_key, key=lambda key: (-round(score_by_key[key], 9), key))[
        :k
    ]
    return [(key, rank, score_by_key[key]) for rank, key in enumerate(ranked, start=1)]


def connected_components(adjacency) -> dict:
    """Map each node in ``adjacency`` to the smallest node in its connected component."""
    component_ids = {}
    for start in sorted(adjacency):
        frontier = {start} - component_ids.keys()
        while frontier:
            component_ids.update(dict.fromkeys(frontier, start))
            frontier = {
                other
                for node in frontier
                for other in adjacency[node]
                if other not in component_ids
            }
    return component_ids


def make_skewed_sets(seed: int = 1, n_wallets: int = 40) -> dict[str, set]:
    """Generate skewed test data: clustered wallets with one hot contract.

    Also includes two wallets that use nearly every contract, duplicate sets, an isolated wallet and edge-case names.
    """
    rng = random.Random(seed)
    contracts = [f"c{i:02}" for i in range(24)]
    sets = {}
    for i in range(n_wallets):
        cluster_contracts = contracts[i % 4 * 5 :][:7]
        sets[f"w{i:02}"] = set(rng.sample(cluster_contracts, rng.randint(1, 6))) | (
            {"hub"} if i % 3 else set()
        )
    sets |= {
        "giant": set(contracts),
        "other giant": set(contracts[4:]) | {"hub", "w00"},
        "loner": {"private"},
    }
    return sets | {
        name: {"", "c01", "c02"} for name in ("", " ", "ｗ", "\U0001f98a", "NA")
    }


def load_filtered_sets(
    data_dir: str, run_cte: str = STANDARD_RUN_CTE
) -> dict[str, set]:
    return group(
        connect(data_dir)
        .sql(f"WITH {run_cte} SELECT wallet, contract FROM cells")
        .fetchall()
    )
