"""Near-duplicate detection for embeddings by cosine similarity, with a recall audit."""

from collections.abc import Iterable, Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    exists,
    expr,
    forall,
    lit,
    pmod,
    size,
    struct,
    xxhash64,
)

from walletkin.llm.embeddings.search import GraphSettings, build_index, search_all
from walletkin.llm.embeddings.shards import build_overlapping_shards
from walletkin.llm.embeddings.vectors import to_unit_vectors
from walletkin.llm.frames import assign_component_ids
from walletkin.workspace import materialize, release, get_row_count

# Maximum number of index builds. An index that fails the recall audit is rebuilt with a higher degree and overlap.
ATTEMPTS = 3
_AUDIT_BATCH_SIZE = 2048
_DIGEST_COLUMNS = ["digest_high", "digest_low"]


def group_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.98,
    settings: GraphSettings = GraphSettings(),
    audit_queries: int = 2000,
    min_recall: float = 0.9,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id``, ``kept`` and the run's ``audit_recall`` for each row.

    Two vectors with the same ``label`` are linked if the search finds the pair and the double-precision
    cosine similarity of their ``embedding`` is at least ``threshold``. Each connected component is
    identified by its smallest id, and that vector is kept. Every vector is indexed and queried. Recall
    is measured against a brute-force search for about ``audit_queries`` of them, and a ``RuntimeError``
    is raised if it stays below ``min_recall`` after retrying with a denser index.

    A vector has no links if it is null, empty or zero, has a null or non-finite element, or has no
    label. Vectors of different dimensions are never linked. A row with a null id has no links and is
    kept. Rows that share an id count as one vector and get the same result. Exact duplicates are
    detected by a 128-bit digest. Empty input produces empty output.
    """
    if not -1 <= threshold < 1:
        raise ValueError("the threshold must be at least -1 and below 1")
    valid_vectors = _prepare_valid_vectors(vectors)
    digests = materialize(
        valid_vectors.groupBy("vec_id")
        .agg(F.min(struct(_DIGEST_COLUMNS)).alias("one"))
        .select("vec_id", "one.*")
    )
    # Collapse exact duplicates into one node, so that a duplicate group costs no more than a single vector.
    groups = materialize(
        digests.groupBy(_DIGEST_COLUMNS).agg(
            F.min("vec_id").alias("node"), count("*").alias("copies")
        )
    )
    deduplicated = (
        valid_vectors.drop("vec_id")
        .dropDuplicates(_DIGEST_COLUMNS)
        .join(groups, _DIGEST_COLUMNS)
        .drop(*_DIGEST_COLUMNS)
    )
    for attempt in range(ATTEMPTS):
        attempt_settings = replace(
            settings,
            overlap=settings.overlap + attempt,
            degree=settings.degree << attempt,
        )
        nodes = materialize(deduplicated)
        ground_truth = _exact_link_counts(nodes, threshold, audit_queries)
        members = build_overlapping_shards(
            nodes, attempt_settings.shard_size, attempt_settings.overlap
        )
        release(nodes)
        link_counts, links = search_all(
            build_index(members, threshold, attempt_settings),
            threshold,
            attempt_settings,
        )
        if (recall := _recall(link_counts, ground_truth)) >= min_recall:
            break
    else:
        raise RuntimeError(
            f"the search found {recall:.1%} of the audited links, less than {min_recall:.1%}"
        )

    node_results = groups.join(link_counts, "node", "left").join(
        assign_component_ids(links), "node", "left"
    )
    results = digests.join(node_results, _DIGEST_COLUMNS).selectExpr(
        "vec_id",
        "coalesce(n_links, 0) + copies - 1 AS n_links",
        "coalesce(component_id, node) AS component_id",
    )
    return (
        vectors.select(col("vec_id").cast("long"))
        .join(results, "vec_id", "left")
        .selectExpr(
            "vec_id",
            "coalesce(n_links, 0) AS n_links",
            "coalesce(component_id, vec_id) AS component_id",
        )
        .withColumns(
            {"kept": expr("vec_id <=> component_id"), "audit_recall": lit(recall)}
        )
    )


def _prepare_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Return each valid ``vector`` with a ``space`` (hash of label and dimension) and a digest of label and values."""
    is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_nonzero = exists("embedding", lambda value: value != 0)
    valid_vectors = vectors.filter(
        col("vec_id").isNotNull() & col("label").isNotNull() & is_finite & is_nonzero
    )
    return valid_vectors.select(
        col("vec_id").cast("long"),
        xxhash64("label", size("embedding")).alias("space"),
        col("embedding").alias("vector"),
        *[
            xxhash64(lit(name), "label", "embedding").alias(name)
            for name in _DIGEST_COLUMNS
        ],
    )


def _exact_link_counts(nodes: DataFrame, threshold: float, n_queries: int) -> DataFrame:
    """Count ``true_links`` by brute force for about ``n_queries`` sampled nodes, omitting nodes with no links."""
    sample = nodes.filter(
        pmod(xxhash64("node"), lit(max(1, get_row_count(nodes)))) < n_queries
    ).toArrow()

    def count_links(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = sample["node"].to_numpy()
        spaces = sample["space"].to_numpy()
        totals = np.zeros(len(sample), np.int64)
        for batch in batches:
            for space in np.intersect1d(batch["space"].to_numpy(), spaces):
                query_indices = np.flatnonzero(spaces == space)
                queries = to_unit_vectors(sample["vector"].take(query_indices))
                candidates = batch.filter(batch["space"].to_numpy() == space)
                for start in range(0, len(candidates), _AUDIT_BATCH_SIZE):
                    rows = candidates.slice(start, _AUDIT_BATCH_SIZE)
                    is_linked = queries @ to_unit_vectors(rows["vector"]).T >= threshold
                    is_linked &= ids[query_indices, None] != rows["node"].to_numpy()
                    totals[query_indices] += is_linked @ rows["copies"].to_numpy()
        yield pa.record_batch({"node": ids[totals > 0], "links": totals[totals > 0]})

    partial_counts = nodes.mapInArrow(count_links, "node long, links long")
    return materialize(
        partial_counts.groupBy("node").agg(F.sum("links").alias("true_links"))
    )


def _recall(link_counts: DataFrame, ground_truth: DataFrame) -> float:
    """The share of all audited links that were found or, if lower, the mean share for one query."""
    joined = ground_truth.join(link_counts, "node", "left").fillna(0, ["n_links"])
    recall = joined.selectExpr(
        "least(sum(n_links) / sum(true_links), avg(n_links / true_links))"
    ).first()[0]
    return 1.0 if recall is None else recall
