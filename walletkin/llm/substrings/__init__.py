"""Substring deduplication using a distributed sparse suffix array."""
