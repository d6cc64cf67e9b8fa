"""Iterative algorithms on the wallet graph. Iteration results are materialized to truncate lineage."""
