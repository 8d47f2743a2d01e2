"""Benchmark contamination detection using size-partitioned MinHash search."""
