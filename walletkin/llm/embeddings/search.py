"""Build a sharded graph index and run range searches across its shards.

A node's neighbours are the union of its neighbours in every shard that contains it. A search starts in
the query's home shard, then probes the home shard of every match and of every close neighbour of a match.
Matches are counted only in their home shard, so each is counted once without materialising all pairs.

Each shard member has two rows, one with its vector and one with its edges. They are aligned only inside
the task that processes the shard, so merging a node's edges does not shuffle any vectors.
"""

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    flatten,
    sort_array,
    when,
)

from walletkin.llm.arrays import (
    to_list_array,
    flatten_lists,
    spanning_forest,
    equal_value_slices,
)
from walletkin.llm.embeddings.graph import ShardGraph, robust_prune
from walletkin.llm.embeddings.shards import MAX_CLUSTERS, cogroup_by_block
from walletkin.llm.embeddings.vectors import filter_pairs_by_cosine, to_unit_vectors
from walletkin.workspace import materialize, get_row_count

_QUERY_BATCH_SIZE = 256
# Allows for rounding error in the single-precision cosine similarities used during graph traversal.
_ROUNDING_TOLERANCE = 1e-4
# Each result row holds one of: a query's link count, a spanning forest edge, or a shard to probe next.
_RESULT_COLUMNS = ["node", "n_links", "other", "shard", "entry"]
_EDGE_SCHEMA = "shard long, node long, neighbours array<long>, exits array<struct<shard: long, entry: long>>"


@dataclass(frozen=True)
class GraphSettings:
    """Index and search parameters. A search expands points within ``slack`` times the threshold angle of the query."""

    shard_size: int = 2048
    overlap: int = 2
    degree: int = 16
    alpha: float = 1.2
    beam_width: int = 16
    slack: float = 1.5

    def __post_init__(self):
        if min(self.overlap, self.degree, self.alpha, self.beam_width, self.slack) < 1:
            raise ValueError(
                "overlap, degree, alpha, beam_width and slack must be at least 1"
            )
        if 8 * self.overlap > min(self.shard_size, MAX_CLUSTERS):
            raise ValueError(
                "the overlap is too large for shards to shrink when they are split"
            )


def build_index(
    members: DataFrame, threshold: float, settings: GraphSettings
) -> DataFrame:
    """Return all shard members, plus edge rows with their merged ``neighbours`` and cross-shard ``exits``.

    The ``exits`` point to the home shards of a node and of its close neighbours.
    """

    def build_shard_edges(rows: pa.Table) -> pa.Table:
        members, home_rows = _split_and_sort_rows(rows)
        points = to_unit_vectors(members["vector"])
        ids = members["node"].to_numpy()
        home_shards = home_rows["home"].to_numpy()
        neighbours = robust_prune(points, settings.degree, settings.alpha)
        sources = np.nonzero(neighbours >= 0)[0]
        targets = neighbours[neighbours >= 0]
        adjacency = np.eye(len(points), dtype=bool)
        adjacency[sources, targets] = True
        is_close = filter_pairs_by_cosine(
            points, points, adjacency, threshold - _ROUNDING_TOLERANCE
        )
        close_targets = np.nonzero(is_close)[1]
        exits = pa.StructArray.from_arrays(
            [home_shards[close_targets], ids[close_targets]], ["shard", "entry"]
        )
        return (
            members.select(["shard", "node"])
            .append_column(
                "neighbours", to_list_array(ids[targets], (neighbours >= 0).sum(axis=1))
            )
            .append_column("exits", to_list_array(exits, is_close.sum(axis=1)))
        )

    node_window = Window.partitionBy("node")
    home_shards = members.select(
        "shard",
        "node",
        F.max(when(col("is_home"), col("shard"))).over(node_window).alias("home"),
    )
    shard_edges = (
        members.unionByName(home_shards, allowMissingColumns=True)
        .groupBy("shard")
        .applyInArrow(build_shard_edges, _EDGE_SCHEMA)
    )
    merged_columns = {
        name: sort_array(array_distinct(flatten(collect_list(name).over(node_window))))
        for name in ("neighbours", "exits")
    }
    cross_shard_exits = F.filter("exits", lambda edge: edge["shard"] != col("shard"))
    edges = materialize(
        shard_edges.withColumns(merged_columns).withColumn("exits", cross_shard_exits)
    )
    return members.unionByName(edges, allowMissingColumns=True)


def search_all(
    index: DataFrame, threshold: float, settings: GraphSettings
) -> tuple[DataFrame, DataFrame]:
    """Query every ``node`` and return its ``n_links``, plus enough links ``(node, other)`` to connect all matches."""

    def search(queries: pa.Table, rows: pa.Table) -> pa.Table:
        return _search_shard(
            queries, _Shard(*_split_and_sort_rows(rows)), threshold, settings
        )

    def search_home_shard(rows: pa.Table) -> pa.Table:
        queries = rows.filter(rows["is_home"]).sort_by("node")
        return search(queries.append_column("entry", queries["node"]), rows)

    schema = ", ".join(f"{name} long" for name in _RESULT_COLUMNS)
    home_members = index.where("is_home")
    all_results = round_results = materialize(
        index.groupBy("shard").applyInArrow(search_home_shard, schema)
    )
    visited = home_members.select("node", "shard")
    while get_row_count(probes := _next_shard_probes(round_results, visited)):
        queries = probes.join(home_members.select("node", "vector"), "node")
        blocks = cogroup_by_block(
            queries, materialize(probes.groupBy("shard").count()), index
        )
        round_results = materialize(blocks.applyInArrow(search, schema))
        all_results = all_results.union(round_results)
        visited = visited.union(probes.select("node", "shard"))
    link_counts = (
        all_results.where("n_links > 0")
        .groupBy("node")
        .agg(F.sum("n_links").alias("n_links"))
    )
    return materialize(link_counts), all_results.where("other IS NOT NULL").select(
        "node", "other"
    )


def _next_shard_probes(results: DataFrame, visited: DataFrame) -> DataFrame:
    """Return the unvisited ``(node, shard)`` pairs to search next, each with an ``entry`` point."""
    candidates = (
        results.where("shard IS NOT NULL")
        .groupBy("node", "shard")
        .agg(F.min("entry").alias("entry"))
    )
    return materialize(candidates.join(visited, ["node", "shard"], "left_anti"))


def _split_and_sort_rows(rows: pa.Table) -> tuple[pa.Table, pa.Table]:
    """Split a shard's rows into those with a vector and those without, both sorted by node."""
    rows = rows.sort_by("node")
    return rows.filter(rows["vector"].is_valid()), rows.filter(rows["vector"].is_null())


def _build_result_table(**columns: np.ndarray) -> pa.Table:
    null_column = pa.nulls(len(columns["node"]), pa.int64())
    return pa.table({name: columns.get(name, null_column) for name in _RESULT_COLUMNS})


def _search_shard(
    queries: pa.Table, shard: "_Shard", threshold: float, settings: GraphSettings
) -> pa.Table:
    results = [_build_result_table(node=np.empty(0, np.int64))]
    links = np.empty((2, 0), np.int64)
    for start in range(0, len(queries), _QUERY_BATCH_SIZE):
        batch = queries.slice(start, _QUERY_BATCH_SIZE)
        query_ids = batch["node"].to_numpy()
        matches = shard.matches(batch, threshold, settings)
        results += shard.ways_on(query_ids, matches)
        matches &= shard.is_home & (query_ids[:, None] != shard.ids)
        results.append(
            _build_result_table(node=query_ids, n_links=matches @ shard.copies)
        )
        rows, columns = np.nonzero(matches)
        links = spanning_forest(
            np.append(links[0], query_ids[rows]),
            np.append(links[1], shard.ids[columns]),
        )
    return pa.concat_tables(
        [*results, _build_result_table(node=links[0], other=links[1])]
    ).combine_chunks()


class _Shard:
    """In-memory index for a single shard."""

    def __init__(self, members: pa.Table, edges: pa.Table):
        self.ids = members["node"].to_numpy()
        self.copies = members["copies"].to_numpy()
        self.is_home = members["is_home"].to_numpy()
        self._points, self._row_of = (
            to_unit_vectors(members["vector"]),
            pd.Index(self.ids).get_indexer,
        )
        rows = np.arange(len(members))

        neighbours, degrees = flatten_lists(edges["neighbours"])
        targets = self._row_of(neighbours.to_numpy())
        self._graph = ShardGraph(
            self._points, np.repeat(rows, degrees)[targets >= 0], targets[targets >= 0]
        )

        exits, n_exits = flatten_lists(edges["exits"])
        exits = np.stack(
            [
                exits.field("shard").to_numpy(),
                exits.field("entry").to_numpy(),
                np.repeat(rows, n_exits),
            ]
        )
        exits = exits[:, np.argsort(exits[0], kind="stable")]
        self._exits = [
            exits[:, shard_slice] for shard_slice in equal_value_slices(exits[0])
        ]

    def matches(
        self, probes: pa.Table, threshold: float, settings: GraphSettings
    ) -> np.ndarray:
        """Return a query-by-member mask of the matches found by the search, verified in double precision."""
        queries = to_unit_vectors(probes["vector"])
        entry_points = self._row_of(probes["entry"].to_numpy())
        seeds = np.column_stack(
            [self._graph.greedy_search(queries, settings.beam_width), entry_points]
        )
        relaxed_threshold = (
            math.cos(min(math.pi, settings.slack * math.acos(threshold)))
            - _ROUNDING_TOLERANCE
        )
        return filter_pairs_by_cosine(
            queries,
            self._points,
            self._graph.expand_range(queries, seeds, relaxed_threshold),
            threshold,
        )

    def ways_on(self, query_ids: np.ndarray, matches: np.ndarray) -> list[pa.Table]:
        """Return the other shards to probe based on each query's matches, with an entry point for each."""
        next_probes = []
        for shards, entry_points, member_indices in self._exits:
            exit_matches = matches[:, member_indices]
            if len(query_indices := np.flatnonzero(exit_matches.any(axis=1))):
                exit_indices = exit_matches[query_indices].argmax(axis=1)
                next_probes.append(
                    _build_result_table(
                        node=query_ids[query_indices],
                        shard=shards[exit_indices],
                        entry=entry_points[exit_indices],
                    )
                )
        return next_probes
