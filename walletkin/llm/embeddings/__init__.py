"""Near-duplicate detection for embeddings, using a robust-pruned graph built on overlapping shards."""
